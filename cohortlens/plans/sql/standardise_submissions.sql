-- Fact rows with one spelling per country, region, tier and municipality.
WITH mended AS (
  SELECT f.*,
    CASE lower(trim(country, E' \t\r\n')) WHEN 'us' THEN 'US' WHEN 'canada' THEN 'Canada' ELSE country END AS country2,
    COALESCE(
      (SELECT min(region_name) FROM region_codes WHERE region_name = f.state_province),
      (SELECT min(region_name) FROM region_codes
       WHERE lower(trim(region_name, E' \t\r\n')) = lower(trim(f.state_province, E' \t\r\n'))),
      state_province) AS region2,
    CASE lower(trim(tier, E' \t\r\n')) WHEN 'leaders' THEN 'Leaders' WHEN 'challengers' THEN 'Challengers'
      WHEN 'visionaries' THEN 'Visionaries' WHEN 'niche players' THEN 'Niche Players' ELSE tier END AS tier2,
    trim(municipality, E' \t\r\n') AS spelling
  FROM facts f
), usual AS (
  SELECT country2, region2, lower(spelling) AS alike, spelling AS usual
  FROM mended
  WHERE country2 IS NOT NULL AND region2 IS NOT NULL AND spelling IS NOT NULL
  GROUP BY country2, region2, spelling
  QUALIFY ROW_NUMBER() OVER (PARTITION BY country2, region2, lower(spelling) ORDER BY count(*) DESC, spelling) = 1
)
SELECT m.* EXCLUDE (country2, region2, tier2, spelling)
    REPLACE (m.country2 AS country, m.region2 AS state_province, m.tier2 AS tier, COALESCE(usual, municipality) AS municipality),
  [c FOR c IN [
    CASE WHEN m.country IS DISTINCT FROM m.country2 THEN 'country' END,
    CASE WHEN municipality IS DISTINCT FROM COALESCE(usual, municipality) THEN 'municipality' END,
    CASE WHEN m.state_province IS DISTINCT FROM m.region2 THEN 'state_province' END,
    CASE WHEN m.tier IS DISTINCT FROM m.tier2 THEN 'tier' END
  ] IF c IS NOT NULL] AS repaired_columns
FROM mended m
LEFT JOIN usual u ON m.country2 = u.country2 AND m.region2 = u.region2 AND lower(m.spelling) = u.alike
