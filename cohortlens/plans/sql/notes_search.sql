-- The 20 rows whose notes best match three words (BM25).
WITH n AS (
  SELECT workbook, sheet_row, regexp_extract_all(lower(ANY_VALUE(notes)), '[\p{L}\p{Nd}]+') AS words
  FROM facts WHERE notes IS NOT NULL GROUP BY ALL
), noted AS (SELECT workbook, sheet_row, words, len(words) AS length FROM n WHERE len(words) > 0),
total AS (SELECT COUNT(*) AS n, AVG(length) AS mean FROM noted),
hits AS (
  SELECT workbook, sheet_row, length, word, len(list_filter(words, lambda x: x = word)) AS f
  FROM noted, (VALUES ('deferred'), ('transit'), ('grant')) AS s(word)
  WHERE list_contains(words, word)
), held AS (SELECT word, COUNT(*) AS d FROM hits GROUP BY word),
scores AS (
  SELECT workbook, sheet_row, round(SUM(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)), 6) AS score
  FROM hits JOIN held USING (word), total GROUP BY ALL
), best AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY score DESC, workbook, sheet_row) AS INTEGER) AS rank, * FROM scores
  WHERE score > 0 QUALIFY rank <= 20
)
SELECT DISTINCT rank, score, workbook, sheet_row, country, state_province, municipality, fiscal_year, notes
FROM best JOIN facts USING (workbook, sheet_row)
