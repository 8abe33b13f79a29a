-- The five municipalities of the same country and year closest in population.
WITH f AS (
  SELECT * FROM latest
  WHERE country IN ('US', 'Canada') AND population IS NOT NULL AND capex_per_capita IS NOT NULL
)
SELECT a.country, a.state_province, a.municipality, a.fiscal_year,
       CAST(ROW_NUMBER() OVER w AS INTEGER) AS peer_rank, a.population, a.capex_per_capita,
       b.state_province AS peer_state_province, b.municipality AS peer_municipality,
       b.population AS peer_population, b.capex_per_capita AS peer_capex_per_capita
FROM f a JOIN f b ON a.country = b.country AND a.fiscal_year = b.fiscal_year
  AND NOT (a.state_province = b.state_province AND a.municipality = b.municipality)
WINDOW w AS (PARTITION BY a.country, a.fiscal_year, a.state_province, a.municipality
             ORDER BY abs(a.population - b.population), b.state_province, b.municipality)
QUALIFY ROW_NUMBER() OVER w <= 5
