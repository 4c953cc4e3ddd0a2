WITH closes AS (
    SELECT ticker, date, round(close, 6) AS price,
        max(round(close, 6)) OVER (PARTITION BY ticker ORDER BY date) AS peak
    FROM $merge_duplicate_bars
    WHERE close > 0
),
troughs AS (
    SELECT ticker, date AS trough, peak AS height, price / peak - 1 AS max_drawdown
    FROM closes
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY price / peak - 1, date) = 1
)
SELECT ticker, max_drawdown,
    min(date) FILTER (max_drawdown < 0 AND price = height) AS peak_date,
    min(trough) FILTER (max_drawdown < 0) AS trough_date,
    min(date) FILTER (max_drawdown < 0 AND price >= height AND date > trough) AS recovery_date
FROM closes JOIN troughs USING (ticker)
GROUP BY ticker, max_drawdown
