-- Map layer rows of both cohorts with total-capex radius and display text.
WITH lookup AS (
  SELECT cache_key, coord.lat AS lat, coord.lon AS lon FROM coord_cache
  WHERE cache_key NOT IN (SELECT cache_key FROM coord_overrides)
  UNION ALL SELECT cache_key, lat, lon FROM coord_overrides
), m AS (
  SELECT c.*, l.lat, l.lon FROM cohort c
  JOIN lookup l ON l.cache_key = c.country || '|' || c.state_province || '|' || c.municipality
  WHERE l.lat IS NOT NULL AND l.lon IS NOT NULL
), mx AS (SELECT country, MAX(capex_local) AS m1 FROM m GROUP BY country)
SELECT m.workbook, m.sheet_row, m.municipality, m.state_province, m.tier, m.lat, m.lon,
       CASE WHEN m.capex_local IS NULL THEN NULL
            ELSE GREATEST(CAST(m.capex_local AS DOUBLE) / CASE WHEN mx.m1 IS NULL OR mx.m1 = 0 THEN 1.0 ELSE CAST(mx.m1 AS DOUBLE) END, 0.05) * 60000 END AS radius,
       CASE m.tier WHEN 'Leaders' THEN [34, 197, 94, 180] WHEN 'Challengers' THEN [37, 99, 235, 180]
                   WHEN 'Visionaries' THEN [139, 92, 246, 180] WHEN 'Niche Players' THEN [107, 114, 128, 180]
                   ELSE [160, 160, 160, 180] END::INTEGER[] AS fill_color,
       CASE WHEN m.capex_local IS NULL THEN 'N/A'
            ELSE '$' || format('{:,.0f}', CAST(m.capex_local AS DOUBLE)) || ' ' || CASE WHEN m.country = 'Canada' THEN 'CAD' ELSE 'USD' END END AS capex_disp,
       CASE WHEN m.capex_per_capita IS NULL THEN 'N/A'
            ELSE '$' || format('{:,.0f}', m.capex_per_capita) || ' ' || CASE WHEN m.country = 'Canada' THEN 'CAD' ELSE 'USD' END END AS capex_pc_disp,
       CASE WHEN m.population IS NULL THEN 'N/A' ELSE format('{:,}', m.population) END AS population_disp,
       CASE WHEN m.fiscal_year IS NULL THEN 'N/A' ELSE CAST(m.fiscal_year AS VARCHAR) END AS fy_disp
FROM m JOIN mx ON m.country = mx.country
