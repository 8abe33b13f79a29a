-- Latest submitted row per municipality and fiscal year.
WITH t AS (
  SELECT f.*, r.file_modified_at
  FROM facts f
  JOIN (SELECT DISTINCT workbook, sheet_row, file_modified_at FROM capex_rows) r
    ON f.workbook = r.workbook AND f.sheet_row = r.sheet_row
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY country, state_province, municipality, fiscal_year
                               ORDER BY file_modified_at DESC, workbook DESC, sheet_row DESC) AS rn
  FROM t
  WHERE country IS NOT NULL AND state_province IS NOT NULL AND municipality IS NOT NULL AND fiscal_year IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
