-- Fact keys without usable coordinates after overrides.
WITH lookup AS (
  SELECT cache_key, coord.lat AS lat FROM coord_cache
  WHERE cache_key NOT IN (SELECT cache_key FROM coord_overrides)
  UNION ALL SELECT cache_key, lat FROM coord_overrides
), k AS (
  SELECT DISTINCT country, state_province, municipality,
         country || '|' || state_province || '|' || municipality AS cache_key
  FROM facts
  WHERE country IS NOT NULL AND state_province IS NOT NULL AND municipality IS NOT NULL
)
SELECT k.country, k.state_province, k.municipality, k.cache_key FROM k
WHERE k.cache_key NOT IN (SELECT cache_key FROM lookup WHERE lat IS NOT NULL)
