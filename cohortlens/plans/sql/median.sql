-- Exact median capex per capita per cohort.
WITH p(country) AS (VALUES ('US'), ('Canada')),
r AS (
  SELECT country, capex_per_capita AS v,
         ROW_NUMBER() OVER (PARTITION BY country ORDER BY capex_per_capita) AS rn,
         COUNT(*) OVER (PARTITION BY country) AS n
  FROM cohort
)
SELECT p.country,
       (MAX(CASE WHEN r.rn = (r.n + 1) // 2 THEN r.v END) + MAX(CASE WHEN r.rn = r.n // 2 + 1 THEN r.v END)) / 2.0
         AS median_capex_per_capita,
       CAST(COALESCE(MAX(r.n), 0) AS BIGINT) AS n_values
FROM p LEFT JOIN r ON p.country = r.country
GROUP BY p.country
