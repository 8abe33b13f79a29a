-- Largest capex by region and tier.
SELECT state_province, tier, MAX(capex_local) AS capex_local FROM facts GROUP BY state_province, tier
