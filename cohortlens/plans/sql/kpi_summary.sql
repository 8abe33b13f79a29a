-- Per preset: rows, total capex and population-weighted capex per resident.
WITH p(country) AS (VALUES ('US'), ('Canada')),
a AS (
  SELECT country, COUNT(*) AS n,
         CAST(COALESCE(SUM(capex_local), 0) AS BIGINT) AS total_capex,
         CAST(COALESCE(SUM(population), 0) AS BIGINT) AS total_pop
  FROM cohort GROUP BY country
)
SELECT p.country,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS n,
       CAST(COALESCE(a.total_capex, 0) AS BIGINT) AS total_capex,
       CASE WHEN COALESCE(a.total_pop, 0) = 0 THEN 0.0
            ELSE CAST(a.total_capex AS DOUBLE) / CAST(a.total_pop AS DOUBLE) END AS avg_per_capita
FROM p LEFT JOIN a ON p.country = a.country
