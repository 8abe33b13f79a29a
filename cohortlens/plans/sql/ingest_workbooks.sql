-- Every workbook row, typed.
SELECT * FROM facts
