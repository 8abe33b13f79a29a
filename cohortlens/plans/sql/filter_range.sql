-- Fact rows with population from 75,000 to 300,000.
SELECT * FROM facts WHERE population BETWEEN 75000 AND 300000
