WITH plain AS (
    SELECT
        ticker, date, stdev_1d,
        lead(open) OVER w / nullif(close, 0) - 1 AS next_night,
        lag(close, 0) OVER w / nullif(lag(close, 1) OVER w, 0) - 1 AS total_return_1d_bk_0d,
        lag(close, 1) OVER w / nullif(lag(close, 2) OVER w, 0) - 1 AS total_return_1d_bk_1d,
        lag(close, 2) OVER w / nullif(lag(close, 3) OVER w, 0) - 1 AS total_return_1d_bk_2d,
        lag(close, 3) OVER w / nullif(lag(close, 4) OVER w, 0) - 1 AS total_return_1d_bk_3d,
        (lead(close, 1) OVER w / nullif(close, 0) - 1) - next_night AS total_return_1d_fwd,
        lag(close, 0) OVER w / nullif(lag(close, 5) OVER w, 0) - 1 AS total_return_5d_bk_0d,
        lag(close, 5) OVER w / nullif(lag(close, 10) OVER w, 0) - 1 AS total_return_5d_bk_5d,
        lag(close, 10) OVER w / nullif(lag(close, 15) OVER w, 0) - 1 AS total_return_5d_bk_10d,
        lag(close, 15) OVER w / nullif(lag(close, 20) OVER w, 0) - 1 AS total_return_5d_bk_15d,
        (lead(close, 5) OVER w / nullif(close, 0) - 1) - next_night AS total_return_5d_fwd,
        lag(close, 0) OVER w / nullif(lag(close, 20) OVER w, 0) - 1 AS total_return_20d_bk_0d,
        lag(close, 20) OVER w / nullif(lag(close, 40) OVER w, 0) - 1 AS total_return_20d_bk_20d,
        lag(close, 40) OVER w / nullif(lag(close, 60) OVER w, 0) - 1 AS total_return_20d_bk_40d,
        lag(close, 60) OVER w / nullif(lag(close, 80) OVER w, 0) - 1 AS total_return_20d_bk_60d,
        (lead(close, 20) OVER w / nullif(close, 0) - 1) - next_night AS total_return_20d_fwd
    FROM $fund_technicals
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT
    ticker, date,
    COLUMNS('total_return_1d_.*'),
    COLUMNS('total_return_1d_.*') / nullif(stdev_1d * sqrt(1), 0) AS "\0_scaled",
    COLUMNS('total_return_5d_.*'),
    COLUMNS('total_return_5d_.*') / nullif(stdev_1d * sqrt(5), 0) AS "\0_scaled",
    COLUMNS('total_return_20d_.*'),
    COLUMNS('total_return_20d_.*') / nullif(stdev_1d * sqrt(20), 0) AS "\0_scaled"
FROM plain
