-- The US cohort's rows as exported.
SELECT * FROM cohort WHERE country = 'US'
