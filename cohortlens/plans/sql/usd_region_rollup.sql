-- Capex in US dollars per resident, per country and region.
WITH g AS (
  SELECT country, state_province,
         CAST(COALESCE(SUM(CAST(capex_usd_equiv AS DECIMAL(38, 6))), 0) AS DOUBLE) AS total_usd,
         CAST(COALESCE(SUM(population), 0) AS BIGINT) AS total_pop,
         COUNT(capex_usd_equiv) AS n_priced
  FROM facts
  WHERE country IN ('US', 'Canada') AND state_province IS NOT NULL
  GROUP BY country, state_province
)
SELECT country, state_province, total_usd, total_pop, n_priced,
       CASE WHEN total_pop = 0 THEN NULL ELSE total_usd / CAST(total_pop AS DOUBLE) END AS usd_per_capita
FROM g
