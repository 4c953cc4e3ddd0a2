SELECT
    date_trunc('month', date)::DATE AS month,
    count(*) AS n_rows,
    count(DISTINCT ticker) AS n_tickers,
    count(DISTINCT date) AS n_dates,
    max(received_on) AS last_received_on
FROM $typed_bars
GROUP BY ALL
