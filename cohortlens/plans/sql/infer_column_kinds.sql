-- Numeric or categorical per contract column, from every row.
WITH n AS (SELECT COUNT(*) AS n FROM facts),
c AS (
  SELECT 'country' AS column_name, COUNT(*) FILTER (WHERE regexp_full_match(country, '\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*')) AS n_numeric FROM facts
  UNION ALL SELECT 'municipality', COUNT(*) FILTER (WHERE regexp_full_match(municipality, '\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*')) FROM facts
  UNION ALL SELECT 'state_province', COUNT(*) FILTER (WHERE regexp_full_match(state_province, '\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*')) FROM facts
  UNION ALL SELECT 'population', COUNT(population) FROM facts
  UNION ALL SELECT 'currency', COUNT(*) FILTER (WHERE regexp_full_match(currency, '\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*')) FROM facts
  UNION ALL SELECT 'capex_local', COUNT(capex_local) FROM facts
  UNION ALL SELECT 'capex_per_capita', COUNT(capex_per_capita) FROM facts
  UNION ALL SELECT 'fx_rate_to_usd', COUNT(fx_rate_to_usd) FROM facts
  UNION ALL SELECT 'capex_usd_equiv', COUNT(capex_usd_equiv) FROM facts
  UNION ALL SELECT 'capex_score', COUNT(capex_score) FROM facts
  UNION ALL SELECT 'vision_score_raw', COUNT(vision_score_raw) FROM facts
  UNION ALL SELECT 'vision_score_norm', COUNT(vision_score_norm) FROM facts
  UNION ALL SELECT 'tier', COUNT(*) FILTER (WHERE regexp_full_match(tier, '\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*')) FROM facts
  UNION ALL SELECT 'classification_method', COUNT(*) FILTER (WHERE regexp_full_match(classification_method, '\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*')) FROM facts
  UNION ALL SELECT 'fiscal_year', COUNT(fiscal_year) FROM facts
  UNION ALL SELECT 'data_source', COUNT(*) FILTER (WHERE regexp_full_match(data_source, '\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*')) FROM facts
  UNION ALL SELECT 'governance_type', COUNT(*) FILTER (WHERE regexp_full_match(governance_type, '\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*')) FROM facts
  UNION ALL SELECT 'notes', COUNT(*) FILTER (WHERE regexp_full_match(notes, '\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*')) FROM facts
)
SELECT c.column_name,
       CASE WHEN c.n_numeric >= GREATEST(1, n.n // 2) THEN 'numeric' ELSE 'categorical' END AS kind,
       CAST(c.n_numeric AS BIGINT) AS n_numeric
FROM c CROSS JOIN n
