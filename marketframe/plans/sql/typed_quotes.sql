-- Every opening quote with a real date or null, and with a finite price or null.
SELECT
    quote_id,
    run_date,
    ticker,
    CASE WHEN length(digits) = 8 AND digits >= '00010101'
         THEN try_strptime(digits, '%Y%m%d')::DATE END AS date,
    CASE WHEN isfinite(px_open) THEN px_open END AS open
FROM (SELECT *, regexp_replace(bar_date, '[^0-9]', '', 'g') AS digits FROM open_quotes)
