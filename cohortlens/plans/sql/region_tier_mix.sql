-- Tier counts per cohort region over each preset's tier list.
WITH d(country, tier) AS (
  VALUES ('US', 'Leaders'), ('US', 'Challengers'), ('US', 'Visionaries'), ('US', 'Niche Players'),
         ('Canada', 'Leaders'), ('Canada', 'Visionaries')
), c AS (SELECT country, state_province, tier, COUNT(*) AS n FROM cohort GROUP BY 1, 2, 3),
r AS (SELECT DISTINCT country, state_province FROM c)
SELECT r.country, r.state_province, d.tier, CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM r JOIN d ON r.country = d.country
LEFT JOIN c ON c.country = r.country AND c.state_province = r.state_province AND c.tier = d.tier
