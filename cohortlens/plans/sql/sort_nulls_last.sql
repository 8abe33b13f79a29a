-- Fact rows numbered by capex descending, NULLs last, ties by source.
SELECT ROW_NUMBER() OVER (ORDER BY capex_local DESC NULLS LAST, workbook, sheet_row) AS position, *
FROM facts
