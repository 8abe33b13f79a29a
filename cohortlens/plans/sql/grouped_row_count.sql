-- Row counts by region and tier.
SELECT state_province, tier, COUNT(*) AS row_count FROM facts GROUP BY state_province, tier
