SELECT
    ticker, date,
    avg(open) AS open, avg(high) AS high, avg(low) AS low, avg(close) AS close,
    count(*) AS n_rows,
    max(received_on) AS last_received_on
FROM $normalize_bars
WHERE date IS NOT NULL AND coalesce(open, high, low, close) IS NOT NULL
GROUP BY ticker, date
