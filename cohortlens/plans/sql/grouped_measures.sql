-- Mean capex and capex per capita by country and fiscal year.
SELECT country, fiscal_year,
       AVG(capex_local) AS capex_local,
       AVG(capex_per_capita) AS capex_per_capita
FROM facts GROUP BY country, fiscal_year
