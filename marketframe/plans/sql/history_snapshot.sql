SELECT DATE '2018-10-31' AS as_of, ticker, date, open, high, low, close
FROM $normalize_bars
WHERE date BETWEEN DATE '2017-01-01' AND DATE '2018-10-31'
  AND ticker IN (SELECT ticker FROM instruments WHERE is_loaded)
