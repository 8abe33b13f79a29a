-- Latest capex per resident of each municipality, with ranks of that year and
-- the change since its previous year with figures.
WITH f AS (
  SELECT *,
         RANK() OVER (PARTITION BY country, fiscal_year ORDER BY capex_per_capita DESC) AS country_rank,
         COUNT(*) OVER (PARTITION BY country, fiscal_year) AS country_n,
         RANK() OVER (PARTITION BY country, state_province, fiscal_year ORDER BY capex_per_capita DESC) AS region_rank,
         COUNT(*) OVER (PARTITION BY country, state_province, fiscal_year) AS region_n,
         LAG(fiscal_year) OVER y AS previous_fiscal_year,
         LAG(capex_per_capita) OVER y AS previous_capex_per_capita,
         LAG(tier) OVER y AS previous_tier,
         MAX(fiscal_year) OVER (PARTITION BY country, state_province, municipality) AS newest
  FROM latest
  WHERE country IN ('US', 'Canada') AND capex_per_capita IS NOT NULL
  WINDOW y AS (PARTITION BY country, state_province, municipality ORDER BY fiscal_year)
)
SELECT country, state_province, municipality, fiscal_year, population, capex_per_capita, tier,
       country_rank, country_n, region_rank, region_n,
       previous_fiscal_year, previous_capex_per_capita, previous_tier,
       capex_per_capita - previous_capex_per_capita AS change
FROM f WHERE fiscal_year = newest
