-- The drill-down table without the technical columns.
SELECT workbook, sheet_row, country, municipality, state_province, population, currency, capex_local,
       capex_per_capita, capex_usd_equiv, capex_score, vision_score_raw, vision_score_norm, tier,
       fiscal_year, governance_type, notes
FROM facts
