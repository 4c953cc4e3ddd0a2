WITH dataset AS $inference_dataset,
complete AS (SELECT ticker, date FROM dataset WHERE COLUMNS(*) IS NOT NULL)
SELECT * FROM dataset
WHERE date NOT IN (SELECT date FROM dataset ANTI JOIN complete USING (ticker, date))
