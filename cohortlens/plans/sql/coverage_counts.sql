-- Per cohort: country rows, kept rows, excluded rows, unmappable kept rows.
WITH p(country) AS (VALUES ('US'), ('Canada')),
lookup AS (
  SELECT cache_key, coord.lat AS lat FROM coord_cache
  WHERE cache_key NOT IN (SELECT cache_key FROM coord_overrides)
  UNION ALL SELECT cache_key, lat FROM coord_overrides
),
n AS (SELECT country, COUNT(*) AS n_cohort FROM facts WHERE country IN ('US', 'Canada') GROUP BY country),
k AS (SELECT country, COUNT(*) AS n_kept FROM cohort GROUP BY country),
u AS (
  SELECT c.country, COUNT(*) AS n_unmapped FROM cohort c
  LEFT JOIN (SELECT cache_key FROM lookup WHERE lat IS NOT NULL) l
    ON l.cache_key = c.country || '|' || c.state_province || '|' || c.municipality
  WHERE l.cache_key IS NULL
  GROUP BY c.country
)
SELECT p.country,
       CAST(COALESCE(n.n_cohort, 0) AS BIGINT) AS n_cohort,
       CAST(COALESCE(k.n_kept, 0) AS BIGINT) AS n_kept,
       CAST(COALESCE(n.n_cohort, 0) - COALESCE(k.n_kept, 0) AS BIGINT) AS n_excluded,
       CAST(COALESCE(u.n_unmapped, 0) AS BIGINT) AS n_unmapped
FROM p LEFT JOIN n ON p.country = n.country LEFT JOIN k ON p.country = k.country LEFT JOIN u ON p.country = u.country
