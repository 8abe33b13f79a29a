-- Number cells with non-blank text that does not read as a number.
WITH u AS (
  UNPIVOT (SELECT workbook, sheet_row, population, capex_local, capex_score, fiscal_year, capex_per_capita,
                  fx_rate_to_usd, capex_usd_equiv, vision_score_raw, vision_score_norm FROM capex_rows)
  ON population, capex_local, capex_score, fiscal_year, capex_per_capita, fx_rate_to_usd, capex_usd_equiv,
     vision_score_raw, vision_score_norm
  INTO NAME column_name VALUE raw_text
)
SELECT workbook, CAST(sheet_row AS BIGINT) AS sheet_row, column_name, raw_text
FROM u
WHERE raw_text IS NOT NULL
  AND regexp_replace(raw_text, '^\s+|\s+$', '', 'g') <> ''
  AND NOT regexp_full_match(raw_text, '\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*')
