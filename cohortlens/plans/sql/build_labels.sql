-- Ranking label, comparison label and lookup key of every fact row.
SELECT f.workbook, f.sheet_row,
       f.municipality || ', ' || COALESCE(rc.abbrev, f.state_province, '') AS rank_label,
       f.municipality || ', ' || f.state_province AS compare_label,
       f.country || '|' || f.state_province || '|' || f.municipality AS cache_key
FROM facts f LEFT JOIN region_codes rc ON f.state_province = rc.region_name
