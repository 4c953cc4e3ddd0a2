WITH funds AS (
    SELECT ticker, date, total_return_20d_bk_0d AS value, round(value, 10) AS level
    FROM $return_features
    WHERE total_return_20d_bk_0d IS NOT NULL
)
SELECT
    ticker, date,
    count(*) OVER day AS n_funds,
    CASE WHEN min(level) OVER day < max(level) OVER day
         THEN (value - avg(value) OVER day) / stddev_samp(value) OVER day END AS z_score,
    percent_rank() OVER (PARTITION BY date ORDER BY level) AS percentile
FROM funds
WINDOW day AS (PARTITION BY date)
