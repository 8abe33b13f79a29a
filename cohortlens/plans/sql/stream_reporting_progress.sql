-- First reports and restatements per country, fiscal year and month.
WITH r AS (
  SELECT DISTINCT f.country, f.state_province, f.municipality, f.fiscal_year, f.workbook, f.sheet_row, c.file_modified_at
  FROM facts f JOIN capex_rows c ON f.workbook = c.workbook AND f.sheet_row = c.sheet_row
  WHERE f.country IN ('US', 'Canada') AND f.state_province IS NOT NULL AND f.municipality IS NOT NULL AND f.fiscal_year IS NOT NULL
), numbered AS (
  SELECT country, fiscal_year, CAST(date_trunc('month', file_modified_at) AS DATE) AS month,
         ROW_NUMBER() OVER (PARTITION BY country, state_province, municipality, fiscal_year
                            ORDER BY file_modified_at, workbook, sheet_row) AS n
  FROM r
), m AS (
  SELECT country, fiscal_year, month, COUNT(*) FILTER (n = 1) AS new_municipalities, COUNT(*) FILTER (n > 1) AS restatements
  FROM numbered GROUP BY ALL
)
SELECT *, CAST(SUM(new_municipalities) OVER (PARTITION BY country, fiscal_year ORDER BY month) AS BIGINT) AS reported_so_far FROM m
