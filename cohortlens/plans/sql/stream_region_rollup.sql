-- Per country and region: totals, member count, weighted ratio.
WITH g AS (
  SELECT country, state_province,
         CAST(COALESCE(SUM(capex_local), 0) AS BIGINT) AS total_capex,
         CAST(COALESCE(SUM(population), 0) AS BIGINT) AS total_pop,
         COUNT(municipality) AS n
  FROM facts
  WHERE country IN ('US', 'Canada') AND state_province IS NOT NULL
  GROUP BY country, state_province
)
SELECT country, state_province, total_capex, total_pop, n,
       CASE WHEN total_pop = 0 THEN NULL ELSE CAST(total_capex AS DOUBLE) / CAST(total_pop AS DOUBLE) END AS weighted_avg,
       CASE WHEN n = 1 THEN state_province || '*' ELSE state_province END AS display_label
FROM g
