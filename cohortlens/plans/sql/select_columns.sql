-- The known columns of a saved column list, in list order.
SELECT municipality, capex_local, fiscal_year FROM facts
