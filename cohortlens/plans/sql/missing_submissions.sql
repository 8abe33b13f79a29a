-- Years that a municipality did not report after its first reported year,
-- though others of its country did.
WITH f AS (SELECT * FROM latest WHERE country IN ('US', 'Canada')),
r AS (SELECT * FROM f WHERE capex_local IS NOT NULL),
expected AS (SELECT DISTINCT country, fiscal_year FROM r),
firsts AS (SELECT country, state_province, municipality, MIN(fiscal_year) AS first_year FROM r GROUP BY ALL),
gaps AS (
  SELECT m.country, m.state_province, m.municipality, e.fiscal_year
  FROM firsts m JOIN expected e ON m.country = e.country AND e.fiscal_year > m.first_year
  EXCEPT SELECT country, state_province, municipality, fiscal_year FROM r
), placed AS (
  SELECT g.*,
         (SELECT MAX(r.fiscal_year) FROM r WHERE r.country = g.country AND r.state_province = g.state_province
            AND r.municipality = g.municipality AND r.fiscal_year < g.fiscal_year) AS last_reported_year,
         (SELECT MIN(r.fiscal_year) FROM r WHERE r.country = g.country AND r.state_province = g.state_province
            AND r.municipality = g.municipality AND r.fiscal_year > g.fiscal_year) AS next_reported_year
  FROM gaps g
)
SELECT p.country, p.state_province, p.municipality, p.fiscal_year, f.fiscal_year IS NOT NULL AS has_row,
       p.last_reported_year, l.capex_local AS last_capex_local, l.population AS last_population, p.next_reported_year
FROM placed p
JOIN r l ON l.country = p.country AND l.state_province = p.state_province AND l.municipality = p.municipality
        AND l.fiscal_year = p.last_reported_year
LEFT JOIN f ON f.country = p.country AND f.state_province = p.state_province AND f.municipality = p.municipality
           AND f.fiscal_year = p.fiscal_year
