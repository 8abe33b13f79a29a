-- Typed fact rows: every raw workbook row with number cells read by the
-- ingest rule (trimmed decimal or exponent literal; anything else NULL).
SELECT
  workbook,
  CAST(sheet_row AS BIGINT) AS sheet_row,
  country,
  municipality,
  state_province,
  CAST(CAST(NULLIF(regexp_extract(population, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS BIGINT) AS population,
  currency,
  CAST(CAST(NULLIF(regexp_extract(capex_local, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS BIGINT) AS capex_local,
  CAST(NULLIF(regexp_extract(capex_per_capita, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS capex_per_capita,
  CAST(NULLIF(regexp_extract(fx_rate_to_usd, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS fx_rate_to_usd,
  CAST(NULLIF(regexp_extract(capex_usd_equiv, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS capex_usd_equiv,
  CAST(CAST(NULLIF(regexp_extract(capex_score, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS BIGINT) AS capex_score,
  CAST(NULLIF(regexp_extract(vision_score_raw, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS vision_score_raw,
  CAST(NULLIF(regexp_extract(vision_score_norm, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS vision_score_norm,
  tier,
  classification_method,
  CAST(CAST(NULLIF(regexp_extract(fiscal_year, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS BIGINT) AS fiscal_year,
  data_source,
  governance_type,
  notes
FROM capex_rows
