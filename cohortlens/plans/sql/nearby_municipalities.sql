-- The five nearest municipalities of the same country by great-circle distance.
WITH lookup AS (
  SELECT cache_key, lat, lon FROM coord_overrides
  UNION ALL
  SELECT cache_key, coord.lat, coord.lon FROM coord_cache WHERE cache_key NOT IN (SELECT cache_key FROM coord_overrides)
), p AS (
  SELECT DISTINCT country, state_province, municipality, lat, lon
  FROM facts JOIN lookup ON cache_key = country || '|' || state_province || '|' || municipality
  WHERE country IN ('US', 'Canada') AND lat IS NOT NULL AND lon IS NOT NULL
), d AS (
  SELECT a.country, a.state_province, a.municipality, b.state_province AS neighbour_state_province, b.municipality AS neighbour_municipality,
         round(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))), 3) AS distance_km
  FROM p a JOIN p b ON a.country = b.country AND NOT (a.state_province = b.state_province AND a.municipality = b.municipality)
)
SELECT country, state_province, municipality, CAST(ROW_NUMBER() OVER w AS INTEGER) AS neighbour_rank,
       neighbour_state_province, neighbour_municipality, distance_km
FROM d
WINDOW w AS (PARTITION BY country, state_province, municipality
             ORDER BY distance_km, neighbour_state_province, neighbour_municipality)
QUALIFY ROW_NUMBER() OVER w <= 5
