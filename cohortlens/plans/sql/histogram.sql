-- 25 equal-width bins of capex per capita per cohort, empty bins included.
WITH b AS (
  SELECT country, MIN(capex_per_capita) AS lo, MAX(capex_per_capita) AS hi FROM cohort GROUP BY country
), bins AS (
  SELECT country, lo, hi, CAST(unnest(range(0, CASE WHEN lo < hi THEN 25 ELSE 1 END)) AS INTEGER) AS bin FROM b
), c AS (
  SELECT c.country,
         CAST(CASE WHEN b.lo < b.hi THEN LEAST(24, FLOOR((c.capex_per_capita - b.lo) * 25 / (b.hi - b.lo))) ELSE 0 END AS INTEGER) AS bin,
         COUNT(*) AS n
  FROM cohort c JOIN b ON c.country = b.country
  GROUP BY 1, 2
)
SELECT bins.country, bins.bin,
       CASE WHEN lo < hi THEN lo + bins.bin * (hi - lo) / 25 ELSE lo END AS bin_lo,
       CASE WHEN lo < hi THEN lo + (bins.bin + 1) * (hi - lo) / 25 ELSE hi END AS bin_hi,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM bins LEFT JOIN c ON bins.country = c.country AND bins.bin = c.bin
