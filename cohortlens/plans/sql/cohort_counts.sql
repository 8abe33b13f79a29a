-- Rows for Canada, for the US, and in total.
SELECT COUNT(*) FILTER (WHERE country = 'Canada') AS canada_n,
       COUNT(*) FILTER (WHERE country = 'US') AS us_n,
       COUNT(*) AS total_n
FROM facts
