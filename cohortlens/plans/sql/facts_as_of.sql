-- The row per municipality and fiscal year that was current at the end of each
-- report date, with the time of the row that followed it.
WITH t AS (
  SELECT DISTINCT f.*, r.file_modified_at
  FROM facts f
  JOIN (SELECT DISTINCT workbook, sheet_row, file_modified_at FROM capex_rows) r
    ON f.workbook = r.workbook AND f.sheet_row = r.sheet_row
  WHERE country IS NOT NULL AND state_province IS NOT NULL AND municipality IS NOT NULL AND fiscal_year IS NOT NULL
), followed AS (
  SELECT *, LEAD(file_modified_at) OVER (PARTITION BY country, state_province, municipality, fiscal_year
                                         ORDER BY file_modified_at, workbook, sheet_row) AS superseded_at
  FROM t
), dates AS (
  SELECT make_date(y, 12, 31) AS as_of FROM range(2019, 2027) AS years(y)
)
SELECT as_of, followed.*
FROM followed JOIN dates
  ON file_modified_at < as_of + INTERVAL 1 DAY AND (superseded_at IS NULL OR superseded_at >= as_of + INTERVAL 1 DAY)
