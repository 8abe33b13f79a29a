-- Fact rows whose tier is Leaders or Challengers.
SELECT * FROM facts WHERE tier IN ('Leaders', 'Challengers')
