-- Per cohort: all rows when 20 or fewer, else top 10 and bottom 10 by capex per capita.
WITH r AS (
  SELECT c.*,
         ROW_NUMBER() OVER (PARTITION BY country ORDER BY capex_per_capita DESC, workbook, sheet_row) AS rnk,
         COUNT(*) OVER (PARTITION BY country) AS n
  FROM cohort c
)
SELECT r.country, CAST(r.rnk AS BIGINT) AS rank,
       CASE WHEN r.n <= 20 THEN 'All' WHEN r.rnk <= 10 THEN 'Top 10' ELSE 'Bottom 10' END AS group_tag,
       r.municipality || ', ' || COALESCE(rc.abbrev, r.state_province, '') AS label,
       r.capex_per_capita, r.workbook, r.sheet_row
FROM r LEFT JOIN region_codes rc ON r.state_province = rc.region_name
WHERE r.n <= 20 OR r.rnk <= 10 OR r.rnk > r.n - 10
