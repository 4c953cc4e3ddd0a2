WITH held AS (
    SELECT *, lead(time_ms, 1, 57600000) OVER w - time_ms AS duration
    FROM $clean_ticks
    WHERE is_regular
    WINDOW w AS (PARTITION BY sym, session_date ORDER BY time_ms, tick_id)
),
samples AS (
    SELECT sym, session_date, time_ms // 300000 AS slot,
        last(price ORDER BY time_ms, tick_id) AS price
    FROM held
    GROUP BY ALL
),
moves AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY sym, session_date ORDER BY slot)) AS move
    FROM samples
),
volatility AS (
    SELECT sym, session_date, sqrt(sum(move * move)) AS realized_volatility FROM moves GROUP BY ALL
)
SELECT sym, session_date,
    count(*) AS n_ticks,
    sum(price * duration) / sum(duration) AS time_weighted_price,
    realized_volatility
FROM held JOIN volatility USING (sym, session_date)
GROUP BY ALL
