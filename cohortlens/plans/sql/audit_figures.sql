-- Submitted rows that fail a check of their figures.
WITH r AS (
  SELECT DISTINCT workbook, sheet_row, country, state_province, municipality, fiscal_year, population, capex_local, capex_per_capita,
         fx_rate_to_usd, capex_usd_equiv, capex_score, vision_score_raw, vision_score_norm,
         upper(trim(country, E' \t\r\n')) AS place, upper(trim(currency, E' \t\r\n')) AS money
  FROM facts
), earlier AS (
  SELECT r.*, l.population AS population_before, l.capex_per_capita AS per_capita_before
  FROM r LEFT JOIN latest l
    ON l.country = r.country AND l.state_province = r.state_province AND l.municipality = r.municipality AND l.fiscal_year < r.fiscal_year
  QUALIFY ROW_NUMBER() OVER (PARTITION BY r.workbook, r.sheet_row ORDER BY l.fiscal_year DESC NULLS LAST) = 1
), priced AS (
  SELECT *, CASE place WHEN 'US' THEN CAST(capex_local AS DOUBLE) WHEN 'CANADA' THEN capex_local * fx_rate_to_usd END AS dollars FROM earlier
), checked AS (
  SELECT *, list_filter([
    CASE WHEN population < 1 OR capex_local < 0 OR capex_per_capita < 0 THEN 'sign' END,
    CASE WHEN abs(capex_per_capita * population - capex_local) > 0.01 * abs(capex_local) THEN 'per_capita' END,
    CASE WHEN abs(capex_usd_equiv - dollars) > 0.01 * abs(dollars) THEN 'usd' END,
    CASE WHEN capex_score NOT BETWEEN 0 AND 4 OR vision_score_norm NOT BETWEEN 0 AND 4 OR vision_score_raw NOT BETWEEN 0 AND 6 THEN 'scale' END,
    CASE WHEN place = 'US' AND money <> 'USD' OR place = 'CANADA' AND money <> 'CAD' THEN 'currency' END,
    CASE WHEN abs(population - population_before) > 0.25 * abs(population_before)
           OR capex_per_capita > per_capita_before * 10 OR capex_per_capita < per_capita_before / 10 THEN 'jump' END
  ], lambda x: x IS NOT NULL) AS failed
  FROM priced
)
SELECT workbook, sheet_row, country, state_province, municipality, fiscal_year, failed FROM checked WHERE len(failed) > 0
