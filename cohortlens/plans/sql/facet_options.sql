-- Distinct non-NULL values of each facet column.
SELECT DISTINCT column_name, value FROM (
  UNPIVOT (SELECT country, municipality, state_province, currency, tier, classification_method,
                  CAST(fiscal_year AS VARCHAR) AS fiscal_year, data_source, governance_type, notes FROM facts)
  ON country, municipality, state_province, currency, tier, classification_method, fiscal_year,
     data_source, governance_type, notes
  INTO NAME column_name VALUE value
) WHERE value IS NOT NULL
