-- Score quadrant of every fact row, split at 2.
SELECT workbook, sheet_row, capex_score, vision_score_norm, tier,
       CASE WHEN capex_score IS NULL OR vision_score_norm IS NULL THEN NULL
            WHEN capex_score >= 2 AND vision_score_norm >= 2 THEN 'Leaders'
            WHEN capex_score >= 2 THEN 'Challengers'
            WHEN vision_score_norm >= 2 THEN 'Visionaries'
            ELSE 'Niche Players' END AS quadrant
FROM facts
