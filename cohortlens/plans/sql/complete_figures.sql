-- Latest rows with missing figures filled, step by step.
WITH one AS (
  SELECT *, COALESCE(population, CASE WHEN capex_local > 0 AND capex_per_capita > 0
                                      THEN CAST(floor(capex_local / capex_per_capita + 0.5) AS BIGINT) END) AS p1
  FROM latest
), around AS (
  SELECT *,
         LAST_VALUE(CASE WHEN p1 IS NOT NULL THEN fiscal_year END IGNORE NULLS) OVER before AS y_before,
         LAST_VALUE(p1 IGNORE NULLS) OVER before AS p_before,
         FIRST_VALUE(CASE WHEN p1 IS NOT NULL THEN fiscal_year END IGNORE NULLS) OVER following AS y_after,
         FIRST_VALUE(p1 IGNORE NULLS) OVER following AS p_after
  FROM one
  WINDOW before AS (PARTITION BY country, state_province, municipality ORDER BY fiscal_year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         following AS (PARTITION BY country, state_province, municipality ORDER BY fiscal_year ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), two AS (
  SELECT *, COALESCE(p1, CASE WHEN y_before IS NOT NULL AND y_after IS NOT NULL
                              THEN CAST(floor((p_before * (y_after - y_before) + (p_after - p_before) * (fiscal_year - y_before))
                                              / (y_after - y_before) + 0.5) AS BIGINT)
                              ELSE COALESCE(p_before, p_after) END) AS p2
  FROM around
), three AS (
  SELECT *, COALESCE(capex_local, CAST(floor(capex_per_capita * p2 + 0.5) AS BIGINT)) AS c3 FROM two
), four AS (
  SELECT *, COALESCE(capex_per_capita, CASE WHEN p2 > 0 THEN c3 / p2 END) AS h4 FROM three
), counted AS (
  SELECT fiscal_year, fx_rate_to_usd, COUNT(*) AS n FROM latest
  WHERE country = 'Canada' AND fx_rate_to_usd IS NOT NULL GROUP BY ALL
), usual AS (
  SELECT fiscal_year AS rate_year, fx_rate_to_usd AS rate FROM counted
  QUALIFY ROW_NUMBER() OVER (PARTITION BY fiscal_year ORDER BY n DESC, fx_rate_to_usd) = 1
), five AS (
  SELECT four.*, COALESCE(fx_rate_to_usd, CASE WHEN country = 'Canada' THEN
           (SELECT arg_max(rate, rate_year) FROM usual WHERE rate_year <= four.fiscal_year) END) AS r5
  FROM four
), six AS (
  SELECT *, COALESCE(capex_usd_equiv, CASE WHEN country = 'US' THEN CAST(c3 AS DOUBLE) ELSE c3 * r5 END) AS u6 FROM five
)
SELECT workbook, sheet_row, country, municipality, state_province, p2 AS population, currency, c3 AS capex_local, h4 AS capex_per_capita,
       r5 AS fx_rate_to_usd, u6 AS capex_usd_equiv, capex_score, vision_score_raw, vision_score_norm, tier, classification_method,
       fiscal_year, data_source, governance_type, notes, file_modified_at,
       list_filter([CASE WHEN population IS NULL AND p2 IS NOT NULL THEN 'population' END,
                    CASE WHEN capex_local IS NULL AND c3 IS NOT NULL THEN 'capex_local' END,
                    CASE WHEN capex_per_capita IS NULL AND h4 IS NOT NULL THEN 'capex_per_capita' END,
                    CASE WHEN fx_rate_to_usd IS NULL AND r5 IS NOT NULL THEN 'fx_rate_to_usd' END,
                    CASE WHEN capex_usd_equiv IS NULL AND u6 IS NOT NULL THEN 'capex_usd_equiv' END], lambda x: x IS NOT NULL) AS filled_columns
FROM six
