-- Every fact row with coordinates from the effective lookup.
WITH lookup AS (
  SELECT cache_key, coord.lat AS lat, coord.lon AS lon FROM coord_cache
  WHERE cache_key NOT IN (SELECT cache_key FROM coord_overrides)
  UNION ALL SELECT cache_key, lat, lon FROM coord_overrides
)
SELECT f.*, l.lat, l.lon
FROM facts f LEFT JOIN lookup l
  ON l.cache_key = f.country || '|' || f.state_province || '|' || f.municipality
