-- Min, max and default slider bounds per cohort country and column.
WITH p(country) AS (VALUES ('US'), ('Canada')),
c(column_name) AS (VALUES ('population'), ('capex_per_capita')),
a AS (
  SELECT country,
         CAST(MIN(population) AS DOUBLE) AS pop_min, CAST(MAX(population) AS DOUBLE) AS pop_max,
         MIN(capex_per_capita) AS pc_min, MAX(capex_per_capita) AS pc_max
  FROM facts WHERE country IN ('US', 'Canada') GROUP BY country
), r AS (
  SELECT p.country, c.column_name,
         CASE WHEN c.column_name = 'population' THEN a.pop_min ELSE a.pc_min END AS min_value,
         CASE WHEN c.column_name = 'population' THEN a.pop_max ELSE a.pc_max END AS max_value
  FROM p CROSS JOIN c LEFT JOIN a ON a.country = p.country
), d AS (
  SELECT *,
         CASE WHEN column_name = 'capex_per_capita' THEN FLOOR(min_value * 100) / 100 ELSE min_value END AS lo,
         CASE WHEN column_name = 'capex_per_capita' THEN CEIL(max_value * 100) / 100 ELSE max_value END AS hi
  FROM r
)
SELECT country, column_name, min_value, max_value,
       CAST(lo AS DOUBLE) AS default_lo,
       CAST(CASE WHEN min_value = max_value THEN lo + 1 ELSE hi END AS DOUBLE) AS default_hi
FROM d
