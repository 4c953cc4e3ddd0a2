SELECT quote_id, run_date AS as_of, ticker, date, open
FROM $typed_quotes
WHERE run_date = DATE '2018-10-31'
  AND date IS NOT NULL
  AND ticker IN (SELECT ticker FROM instruments WHERE is_loaded)
