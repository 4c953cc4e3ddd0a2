-- Every landed bar with a real date or null, and with finite prices or null.
SELECT
    ticker,
    CASE WHEN length(digits) = 8 AND digits >= '00010101'
         THEN try_strptime(digits, '%Y%m%d')::DATE END AS date,
    bar_date,
    CASE WHEN isfinite(px_open) THEN px_open END AS open,
    CASE WHEN isfinite(px_high) THEN px_high END AS high,
    CASE WHEN isfinite(px_low) THEN px_low END AS low,
    CASE WHEN isfinite(px_close) THEN px_close END AS close,
    received_on
FROM (SELECT *, regexp_replace(bar_date, '[^0-9]', '', 'g') AS digits FROM daily_bars)
