-- The effective coordinate lookup: overrides replace or add keys.
SELECT cache_key, coord.lat AS lat, coord.lon AS lon, coord.display AS display, 'cache' AS source
FROM coord_cache WHERE cache_key NOT IN (SELECT cache_key FROM coord_overrides)
UNION ALL
SELECT cache_key, lat, lon, display, 'override' FROM coord_overrides
