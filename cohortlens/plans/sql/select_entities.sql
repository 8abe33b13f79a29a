-- Fact rows labelled with one of the US cohort's three smallest labels.
WITH picks AS (
  SELECT DISTINCT municipality || ', ' || state_province AS label FROM cohort
  WHERE country = 'US' AND municipality IS NOT NULL
  ORDER BY label LIMIT 3
)
SELECT f.municipality || ', ' || f.state_province AS label, f.*
FROM facts f WHERE f.municipality || ', ' || f.state_province IN (SELECT label FROM picks)
