-- Each later submission of a municipality and fiscal year beside the one before it.
WITH submitted AS (
  SELECT DISTINCT f.*, r.file_modified_at
  FROM facts f
  JOIN (SELECT DISTINCT workbook, sheet_row, file_modified_at FROM capex_rows) r
    ON f.workbook = r.workbook AND f.sheet_row = r.sheet_row
  WHERE country IS NOT NULL AND state_province IS NOT NULL AND municipality IS NOT NULL AND fiscal_year IS NOT NULL
), compared AS (
  SELECT *, ROW_NUMBER() OVER w - 1 AS revision, LAG(submitted) OVER w AS p
  FROM submitted
  WINDOW w AS (PARTITION BY country, state_province, municipality, fiscal_year
               ORDER BY file_modified_at, workbook, sheet_row)
)
SELECT country, state_province, municipality, fiscal_year, revision, workbook, sheet_row, file_modified_at,
  p.capex_local AS previous_capex_local, capex_local, capex_local - p.capex_local AS capex_change,
  p.tier AS previous_tier, tier,
  [c FOR c IN [
    CASE WHEN population IS DISTINCT FROM p.population THEN 'population' END,
    CASE WHEN currency IS DISTINCT FROM p.currency THEN 'currency' END,
    CASE WHEN capex_local IS DISTINCT FROM p.capex_local THEN 'capex_local' END,
    CASE WHEN capex_per_capita IS DISTINCT FROM p.capex_per_capita THEN 'capex_per_capita' END,
    CASE WHEN fx_rate_to_usd IS DISTINCT FROM p.fx_rate_to_usd THEN 'fx_rate_to_usd' END,
    CASE WHEN capex_usd_equiv IS DISTINCT FROM p.capex_usd_equiv THEN 'capex_usd_equiv' END,
    CASE WHEN capex_score IS DISTINCT FROM p.capex_score THEN 'capex_score' END,
    CASE WHEN vision_score_raw IS DISTINCT FROM p.vision_score_raw THEN 'vision_score_raw' END,
    CASE WHEN vision_score_norm IS DISTINCT FROM p.vision_score_norm THEN 'vision_score_norm' END,
    CASE WHEN tier IS DISTINCT FROM p.tier THEN 'tier' END,
    CASE WHEN classification_method IS DISTINCT FROM p.classification_method THEN 'classification_method' END,
    CASE WHEN data_source IS DISTINCT FROM p.data_source THEN 'data_source' END,
    CASE WHEN governance_type IS DISTINCT FROM p.governance_type THEN 'governance_type' END,
    CASE WHEN notes IS DISTINCT FROM p.notes THEN 'notes' END
  ] IF c IS NOT NULL] AS changed_columns
FROM compared
WHERE revision > 0
