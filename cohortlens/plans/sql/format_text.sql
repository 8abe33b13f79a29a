-- Display text of the free-text fields of every fact row.
SELECT workbook, sheet_row,
       CASE WHEN governance_type IS NULL OR governance_type = '' THEN 'N/A' ELSE governance_type END AS governance_text,
       CASE WHEN data_source IS NULL OR data_source = '' THEN 'N/A' ELSE data_source END AS source_text,
       CASE WHEN regexp_matches(notes, '[^\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
            THEN notes END AS notes_text
FROM facts
