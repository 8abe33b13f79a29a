-- Totals per country for every subset of region, tier and fiscal year.
SELECT country,
       concat_ws(',', CASE WHEN GROUPING(state_province) = 0 THEN 'state_province' END,
                 CASE WHEN GROUPING(tier) = 0 THEN 'tier' END,
                 CASE WHEN GROUPING(fiscal_year) = 0 THEN 'fiscal_year' END) AS grouped_by,
       state_province, tier, fiscal_year,
       CAST(COALESCE(SUM(capex_local), 0) AS BIGINT) AS total_capex,
       CAST(COALESCE(SUM(population), 0) AS BIGINT) AS total_pop,
       COUNT(*) AS n,
       CASE WHEN COALESCE(SUM(population), 0) <> 0
            THEN CAST(COALESCE(SUM(capex_local), 0) AS DOUBLE) / CAST(SUM(population) AS DOUBLE) END AS weighted_avg
FROM latest
WHERE country IN ('US', 'Canada')
GROUP BY country, CUBE (state_province, tier, fiscal_year)
