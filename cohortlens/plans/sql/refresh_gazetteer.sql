-- The lookup after overrides, kept entries and one resolution of new keys.
WITH base AS (
  SELECT cache_key, coord.lat AS lat, coord.lon AS lon, coord.display AS display FROM coord_cache
  WHERE cache_key NOT IN (SELECT cache_key FROM coord_overrides)
  UNION ALL SELECT cache_key, lat, lon, display FROM coord_overrides
), k AS (
  SELECT DISTINCT country, state_province, municipality,
         country || '|' || state_province || '|' || municipality AS cache_key
  FROM facts
  WHERE country IS NOT NULL AND state_province IS NOT NULL AND municipality IS NOT NULL
), todo AS (
  SELECT * FROM k WHERE cache_key NOT IN (SELECT cache_key FROM base)
)
SELECT cache_key, lat, lon, display FROM base
UNION ALL
SELECT t.cache_key, p.lat, p.lon, p.display
FROM todo t LEFT JOIN places p
  ON p.query = t.municipality || ', ' || t.state_province || ', ' || CASE WHEN t.country = 'US' THEN 'United States' ELSE t.country END
