-- Fact rows passing the default page filter of either country preset.
SELECT * FROM facts
WHERE (country = 'US' AND tier IN ('Leaders', 'Challengers', 'Visionaries', 'Niche Players')
       AND state_province IS NOT NULL AND population IS NOT NULL AND capex_per_capita IS NOT NULL)
   OR (country = 'Canada' AND tier IN ('Leaders', 'Visionaries')
       AND state_province IS NOT NULL AND population IS NOT NULL AND capex_per_capita IS NOT NULL
       AND fiscal_year IS NOT NULL)
