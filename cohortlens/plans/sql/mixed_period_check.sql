-- Fiscal years of the Canada cohort's three smallest labels.
WITH picks AS (
  SELECT DISTINCT municipality || ', ' || state_province AS label FROM cohort
  WHERE country = 'Canada' AND municipality IS NOT NULL
  ORDER BY label LIMIT 3
), y AS (
  SELECT COALESCE(list_sort(list_distinct(list(fiscal_year))), []) AS years FROM cohort
  WHERE country = 'Canada' AND municipality || ', ' || state_province IN (SELECT label FROM picks)
)
SELECT CAST(years AS BIGINT[]) AS years, len(years) > 1 AS mixed FROM y
