-- Bubble radius of each mappable cohort row, scaled to the cohort maximum.
WITH lookup AS (
  SELECT cache_key, coord.lat AS lat, coord.lon AS lon FROM coord_cache
  WHERE cache_key NOT IN (SELECT cache_key FROM coord_overrides)
  UNION ALL SELECT cache_key, lat, lon FROM coord_overrides
), m AS (
  SELECT c.*, l.lat, l.lon FROM cohort c
  JOIN lookup l ON l.cache_key = c.country || '|' || c.state_province || '|' || c.municipality
  WHERE l.lat IS NOT NULL AND l.lon IS NOT NULL
), mx AS (
  SELECT country, MAX(capex_local) AS m1, MAX(capex_per_capita) AS m2 FROM m GROUP BY country
)
SELECT m.workbook, m.sheet_row, m.country, m.municipality,
       CASE WHEN m.capex_local IS NULL THEN NULL
            ELSE GREATEST(CAST(m.capex_local AS DOUBLE) / CASE WHEN mx.m1 IS NULL OR mx.m1 = 0 THEN 1.0 ELSE CAST(mx.m1 AS DOUBLE) END, 0.05) * 60000 END AS radius_total,
       CASE WHEN m.capex_per_capita IS NULL THEN NULL
            ELSE GREATEST(m.capex_per_capita / CASE WHEN mx.m2 IS NULL OR mx.m2 = 0 THEN 1.0 ELSE mx.m2 END, 0.05) * 40000 END AS radius_per_capita
FROM m JOIN mx ON m.country = mx.country
