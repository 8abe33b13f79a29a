-- Cohort rows per tier over each preset's tier list, zeros included.
WITH d(country, tier, tier_order) AS (
  VALUES ('US', 'Leaders', 1), ('US', 'Challengers', 2), ('US', 'Visionaries', 3),
         ('US', 'Niche Players', 4), ('Canada', 'Leaders', 1), ('Canada', 'Visionaries', 2)
), c AS (SELECT country, tier, COUNT(*) AS n FROM cohort GROUP BY country, tier)
SELECT d.country, d.tier, CAST(d.tier_order AS INTEGER) AS tier_order, CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM d LEFT JOIN c ON d.country = c.country AND d.tier = c.tier
