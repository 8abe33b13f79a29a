-- US cohort comparison labels in ascending order, numbered.
SELECT ROW_NUMBER() OVER (ORDER BY label NULLS LAST) AS position, label
FROM (SELECT municipality || ', ' || state_province AS label FROM cohort WHERE country = 'US')
