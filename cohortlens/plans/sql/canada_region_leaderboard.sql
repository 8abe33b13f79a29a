-- The 25 Canadian regions with the highest weighted capex per resident.
WITH g AS (
  SELECT state_province,
         CAST(COALESCE(SUM(capex_local), 0) AS BIGINT) AS total_capex,
         CAST(COALESCE(SUM(population), 0) AS BIGINT) AS total_pop,
         COUNT(municipality) AS n
  FROM cohort
  WHERE country = 'Canada'
  GROUP BY state_province
)
SELECT state_province, total_capex, total_pop, n,
       CASE WHEN total_pop = 0 THEN NULL ELSE CAST(total_capex AS DOUBLE) / CAST(total_pop AS DOUBLE) END AS weighted_avg,
       CASE WHEN n = 1 THEN state_province || '*' ELSE state_province END AS display_label,
       (SELECT COUNT(*) FROM g) AS n_groups
FROM g
ORDER BY weighted_avg DESC NULLS LAST, state_province
LIMIT 25
