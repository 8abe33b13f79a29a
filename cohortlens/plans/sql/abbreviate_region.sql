-- Two-letter code of each region name in the fact rows.
SELECT s.state_province, COALESCE(rc.abbrev, s.state_province, '') AS abbrev
FROM (SELECT DISTINCT state_province FROM facts) s
LEFT JOIN region_codes rc ON s.state_province = rc.region_name
