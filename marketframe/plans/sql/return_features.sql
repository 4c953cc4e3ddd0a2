SELECT
    ticker, date,
    lag(close, 0) OVER w / nullif(lag(close, 20) OVER w, 0) - 1 AS total_return_20d_bk_0d,
    lag(close, 20) OVER w / nullif(lag(close, 40) OVER w, 0) - 1 AS total_return_20d_bk_20d,
    lag(close, 40) OVER w / nullif(lag(close, 60) OVER w, 0) - 1 AS total_return_20d_bk_40d,
    lag(close, 60) OVER w / nullif(lag(close, 80) OVER w, 0) - 1 AS total_return_20d_bk_60d,
    lead(close, 5) OVER w / nullif(close, 0) - 1 AS total_return_5d_fwd
FROM $fund_technicals
WINDOW w AS (PARTITION BY ticker ORDER BY date)
