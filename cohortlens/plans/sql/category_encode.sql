-- Map and chart colour of every fact row's tier.
SELECT workbook, sheet_row, tier,
       CASE tier WHEN 'Leaders' THEN [34, 197, 94, 180] WHEN 'Challengers' THEN [37, 99, 235, 180]
                 WHEN 'Visionaries' THEN [139, 92, 246, 180] WHEN 'Niche Players' THEN [107, 114, 128, 180]
                 ELSE [160, 160, 160, 180] END::INTEGER[] AS fill_color,
       CASE tier WHEN 'Leaders' THEN '#22c55e' WHEN 'Challengers' THEN '#2563eb'
                 WHEN 'Visionaries' THEN '#8b5cf6' ELSE '#6b7280' END AS hex_color
FROM facts
