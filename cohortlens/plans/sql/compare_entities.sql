-- Comparison cards of each cohort's three smallest labels.
WITH picks AS (
  SELECT country, label FROM (
    SELECT country, label, ROW_NUMBER() OVER (PARTITION BY country ORDER BY label) AS k FROM (
      SELECT DISTINCT country, municipality || ', ' || state_province AS label FROM cohort
      WHERE municipality IS NOT NULL))
  WHERE k <= 3
), s AS (
  SELECT c.municipality || ', ' || c.state_province AS label, c.*,
         CASE WHEN c.country = 'Canada' THEN 'CAD' ELSE 'USD' END AS cur
  FROM cohort c JOIN picks p ON p.country = c.country AND p.label = c.municipality || ', ' || c.state_province
), f AS (
  SELECT label, workbook, sheet_row, country, 'Population' AS field,
         CASE WHEN population IS NULL THEN 'N/A' ELSE format('{:,}', population) END AS value FROM s
  UNION ALL SELECT label, workbook, sheet_row, country, 'Fiscal year',
         CASE WHEN fiscal_year IS NULL THEN 'N/A' ELSE CAST(fiscal_year AS VARCHAR) END FROM s WHERE country = 'Canada'
  UNION ALL SELECT label, workbook, sheet_row, country, 'Capex',
         CASE WHEN capex_local IS NULL THEN 'N/A' ELSE '$' || format('{:,.0f}', CAST(capex_local AS DOUBLE)) || ' ' || cur END FROM s
  UNION ALL SELECT label, workbook, sheet_row, country, 'Capex per capita',
         CASE WHEN capex_per_capita IS NULL THEN 'N/A' ELSE '$' || format('{:,.0f}', capex_per_capita) || ' ' || cur END FROM s
  UNION ALL SELECT label, workbook, sheet_row, country, 'FX rate to USD',
         CASE WHEN fx_rate_to_usd IS NULL THEN 'N/A' ELSE format('{:,.4f}', fx_rate_to_usd) END FROM s WHERE country = 'Canada'
  UNION ALL SELECT label, workbook, sheet_row, country, 'Capex score (0-4)',
         CASE WHEN capex_score IS NULL THEN 'N/A' ELSE format('{:,}', capex_score) END FROM s
  UNION ALL SELECT label, workbook, sheet_row, country, 'Vision score raw (0-6)',
         CASE WHEN vision_score_raw IS NULL THEN 'N/A' ELSE format('{:,.1f}', vision_score_raw) END FROM s WHERE country = 'Canada'
  UNION ALL SELECT label, workbook, sheet_row, country, 'Vision score norm (0-4)',
         CASE WHEN vision_score_norm IS NULL THEN 'N/A' ELSE format('{:,.1f}', vision_score_norm) END FROM s WHERE country = 'Canada'
  UNION ALL SELECT label, workbook, sheet_row, country, 'Governance type',
         CASE WHEN governance_type IS NULL OR governance_type = '' THEN 'N/A' ELSE governance_type END FROM s WHERE country = 'Canada'
  UNION ALL SELECT label, workbook, sheet_row, country, 'Data source',
         CASE WHEN data_source IS NULL OR data_source = '' THEN 'N/A' ELSE data_source END FROM s
), o(country, field, field_position) AS (
  VALUES ('Canada', 'Population', 1), ('Canada', 'Fiscal year', 2), ('Canada', 'Capex', 3),
         ('Canada', 'Capex per capita', 4), ('Canada', 'FX rate to USD', 5), ('Canada', 'Capex score (0-4)', 6),
         ('Canada', 'Vision score raw (0-6)', 7), ('Canada', 'Vision score norm (0-4)', 8),
         ('Canada', 'Governance type', 9), ('Canada', 'Data source', 10),
         ('US', 'Population', 1), ('US', 'Capex', 2), ('US', 'Capex per capita', 3),
         ('US', 'Capex score (0-4)', 4), ('US', 'Data source', 5)
)
SELECT f.label, f.workbook, f.sheet_row, CAST(o.field_position AS INTEGER) AS field_position, f.field, f.value
FROM f JOIN o ON o.country = f.country AND o.field = f.field
