WITH sessions AS (
    SELECT *,
        (close::DECIMAL(30, 6) * 1000000)::HUGEINT AS millionths,
        CASE WHEN ticker = 'VIX' THEN 10000 ELSE 100 END AS step
    FROM $panel_changes
    WINDOW day AS (PARTITION BY date)
    QUALIFY count(close) OVER day = 0 OR bool_or(chg_pct_1d IS DISTINCT FROM 0) OVER day
)
SELECT
    ticker, date, open, high, low, close,
    close AS px_last,
    close AS tot_return_index_gross_dvd,
    chg_pct_1d,
    CASE WHEN count(close) OVER last_5 = 5
         THEN round_even(sum(millionths) OVER last_5 / (5 * step), 0) * step / 1e6
         END AS mov_avg_5d,
    CASE WHEN count(close) OVER last_10 = 10
         THEN round_even(sum(millionths) OVER last_10 / (10 * step), 0) * step / 1e6
         END AS mov_avg_10d,
    CASE WHEN count(close) OVER last_30 = 30
         THEN round_even(sum(millionths) OVER last_30 / (30 * step), 0) * step / 1e6
         END AS mov_avg_30d,
    CASE WHEN count(close) OVER last_60 = 60
         THEN round_even(sum(millionths) OVER last_60 / (60 * step), 0) * step / 1e6
         END AS mov_avg_60d,
    CASE WHEN count(close) OVER last_100 = 100
         THEN round_even(sum(millionths) OVER last_100 / (100 * step), 0) * step / 1e6
         END AS mov_avg_100d,
    CASE WHEN count(chg_pct_1d) OVER last_250 < 250 THEN NULL
         WHEN min(chg_pct_1d) OVER last_250 = max(chg_pct_1d) OVER last_250 THEN 0
         ELSE stddev_samp(chg_pct_1d) OVER last_250 / 100
         END AS stdev_1d
FROM sessions
WINDOW
    last_5 AS (PARTITION BY ticker ORDER BY date ROWS 4 PRECEDING),
    last_10 AS (PARTITION BY ticker ORDER BY date ROWS 9 PRECEDING),
    last_30 AS (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING),
    last_60 AS (PARTITION BY ticker ORDER BY date ROWS 59 PRECEDING),
    last_100 AS (PARTITION BY ticker ORDER BY date ROWS 99 PRECEDING),
    last_250 AS (PARTITION BY ticker ORDER BY date ROWS 249 PRECEDING)
