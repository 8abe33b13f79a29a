-- Weighted capex per resident per region and year of the latest submissions,
-- with the change from the region's previous year present.
WITH t AS (
  SELECT f.*, r.file_modified_at
  FROM facts f
  JOIN (SELECT DISTINCT workbook, sheet_row, file_modified_at FROM capex_rows) r
    ON f.workbook = r.workbook AND f.sheet_row = r.sheet_row
), latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY country, state_province, municipality, fiscal_year
                                 ORDER BY file_modified_at DESC, workbook DESC, sheet_row DESC) AS rn
    FROM t
    WHERE country IS NOT NULL AND state_province IS NOT NULL AND municipality IS NOT NULL AND fiscal_year IS NOT NULL)
  WHERE rn = 1
), y AS (
  SELECT country, state_province, fiscal_year,
         CASE WHEN COALESCE(SUM(population), 0) = 0 THEN NULL
              ELSE CAST(COALESCE(SUM(capex_local), 0) AS DOUBLE) / CAST(SUM(population) AS DOUBLE) END AS weighted_avg
  FROM latest WHERE country IN ('US', 'Canada')
  GROUP BY country, state_province, fiscal_year
)
SELECT country, state_province, fiscal_year, weighted_avg,
       LAG(fiscal_year) OVER w AS previous_year,
       LAG(weighted_avg) OVER w AS previous_avg,
       weighted_avg - LAG(weighted_avg) OVER w AS change
FROM y
WINDOW w AS (PARTITION BY country, state_province ORDER BY fiscal_year)
