-- Fact rows with both a capex score and a normalised vision score.
SELECT * FROM facts WHERE capex_score IS NOT NULL AND vision_score_norm IS NOT NULL
