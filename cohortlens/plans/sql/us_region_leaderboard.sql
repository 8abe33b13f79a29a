-- The 25 US regions with the highest population-weighted capex per resident.
WITH g AS (
  SELECT state_province,
         CAST(COALESCE(SUM(capex_local), 0) AS BIGINT) AS total_capex,
         CAST(COALESCE(SUM(population), 0) AS BIGINT) AS total_pop,
         COUNT(municipality) AS n
  FROM facts
  WHERE country = 'US' AND state_province IS NOT NULL
    AND tier IN ('Leaders', 'Challengers', 'Visionaries', 'Niche Players')
    AND population BETWEEN 75000 AND 300000
    AND capex_per_capita BETWEEN 0 AND 100000
  GROUP BY state_province
)
SELECT state_province, total_capex, total_pop, n,
       CAST(total_capex AS DOUBLE) / NULLIF(CAST(total_pop AS DOUBLE), 0) AS weighted_avg,
       CASE WHEN n = 1 THEN state_province || '*' ELSE state_province END AS display_label,
       (SELECT COUNT(*) FROM g) AS n_groups
FROM g
ORDER BY weighted_avg DESC NULLS LAST, state_province
LIMIT 25
