-- Canada picks still valid: two smallest labels, a US label, the first again.
WITH ca AS (
  SELECT label, ROW_NUMBER() OVER (ORDER BY label) AS k FROM (
    SELECT DISTINCT municipality || ', ' || state_province AS label FROM cohort
    WHERE country = 'Canada' AND municipality IS NOT NULL)
), us AS (
  SELECT MIN(municipality || ', ' || state_province) AS label FROM cohort WHERE country = 'US'
), picks AS (
  SELECT 1 AS pick_position, label FROM ca WHERE k = 1
  UNION ALL SELECT 2, label FROM us
  UNION ALL SELECT 3, label FROM ca WHERE k = 2
  UNION ALL SELECT 4, label FROM ca WHERE k = 1
)
SELECT CAST(p.pick_position AS INTEGER) AS pick_position, p.label FROM picks p
WHERE p.label IN (SELECT municipality || ', ' || state_province FROM cohort WHERE country = 'Canada')
