-- Sheet rows read more than once; municipality-years in several sheet rows.
WITH k AS (
  SELECT DISTINCT country, state_province, municipality, fiscal_year, workbook, sheet_row
  FROM facts
  WHERE country IS NOT NULL AND state_province IS NOT NULL AND municipality IS NOT NULL AND fiscal_year IS NOT NULL
)
SELECT 'repeated_row' AS kind, workbook, sheet_row,
       CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS state_province,
       CAST(NULL AS VARCHAR) AS municipality, CAST(NULL AS BIGINT) AS fiscal_year,
       COUNT(*) AS copies, CAST(NULL AS BIGINT) AS n_workbooks
FROM facts GROUP BY workbook, sheet_row HAVING COUNT(*) > 1
UNION ALL
SELECT 'repeated_key', CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT),
       country, state_province, municipality, fiscal_year,
       COUNT(*), COUNT(DISTINCT workbook)
FROM k GROUP BY country, state_province, municipality, fiscal_year HAVING COUNT(*) > 1
