-- The regional rollup split by fiscal year.
WITH g AS (
  SELECT country, state_province, fiscal_year,
         CAST(COALESCE(SUM(capex_local), 0) AS BIGINT) AS total_capex,
         CAST(COALESCE(SUM(population), 0) AS BIGINT) AS total_pop,
         COUNT(municipality) AS n
  FROM facts
  WHERE country IN ('US', 'Canada') AND state_province IS NOT NULL AND fiscal_year IS NOT NULL
  GROUP BY country, state_province, fiscal_year
)
SELECT country, state_province, fiscal_year, total_capex, total_pop, n,
       CASE WHEN total_pop = 0 THEN NULL ELSE CAST(total_capex AS DOUBLE) / CAST(total_pop AS DOUBLE) END AS weighted_avg
FROM g
