-- Histogram bins, median and pick markers of both cohorts.
WITH b AS (
  SELECT country, MIN(capex_per_capita) AS lo, MAX(capex_per_capita) AS hi FROM cohort GROUP BY country
), bins AS (
  SELECT country, lo, hi, CAST(unnest(range(0, CASE WHEN lo < hi THEN 25 ELSE 1 END)) AS INTEGER) AS bin FROM b
), cnt AS (
  SELECT c.country,
         CAST(CASE WHEN b.lo < b.hi THEN LEAST(24, FLOOR((c.capex_per_capita - b.lo) * 25 / (b.hi - b.lo))) ELSE 0 END AS INTEGER) AS bin,
         COUNT(*) AS n
  FROM cohort c JOIN b ON c.country = b.country GROUP BY 1, 2
), r AS (
  SELECT country, capex_per_capita AS v,
         ROW_NUMBER() OVER (PARTITION BY country ORDER BY capex_per_capita) AS rn,
         COUNT(*) OVER (PARTITION BY country) AS n
  FROM cohort
), med AS (
  SELECT p.country,
         (MAX(CASE WHEN r.rn = (r.n + 1) // 2 THEN r.v END) + MAX(CASE WHEN r.rn = r.n // 2 + 1 THEN r.v END)) / 2.0 AS v
  FROM (VALUES ('US'), ('Canada')) p(country) LEFT JOIN r ON p.country = r.country GROUP BY p.country
), picks AS (
  SELECT country, label FROM (
    SELECT country, label, ROW_NUMBER() OVER (PARTITION BY country ORDER BY label) AS k FROM (
      SELECT DISTINCT country, municipality || ', ' || state_province AS label FROM cohort
      WHERE municipality IS NOT NULL))
  WHERE k <= 3
)
SELECT bins.country, 'bin' AS kind, bins.bin,
       CASE WHEN lo < hi THEN lo + bins.bin * (hi - lo) / 25 ELSE lo END AS bin_lo,
       CASE WHEN lo < hi THEN lo + (bins.bin + 1) * (hi - lo) / 25 ELSE hi END AS bin_hi,
       CAST(COALESCE(cnt.n, 0) AS BIGINT) AS n,
       CAST(NULL AS VARCHAR) AS label, CAST(NULL AS DOUBLE) AS value, CAST(NULL AS VARCHAR) AS tier
FROM bins LEFT JOIN cnt ON bins.country = cnt.country AND bins.bin = cnt.bin
UNION ALL
SELECT country, 'median', NULL, NULL, NULL, NULL, NULL, v, NULL FROM med
UNION ALL
SELECT c.country, 'marker', NULL, NULL, NULL, NULL, c.municipality || ', ' || c.state_province, c.capex_per_capita, c.tier
FROM cohort c JOIN picks p ON p.country = c.country AND p.label = c.municipality || ', ' || c.state_province
