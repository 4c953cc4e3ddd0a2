WITH breaches AS (
    SELECT *, (price / prev_close - 1) / stdev_1d AS scaled_move,
        CASE WHEN scaled_move > 0 THEN 'up' ELSE 'down' END AS direction
    FROM $ticks_with_baseline
    WHERE prev_close > 0 AND stdev_1d > 0 AND abs(scaled_move) > 3
)
SELECT sym, session_date, direction, tick_id, time_ms, price, scaled_move,
    count(*) OVER alert AS n_breaches
FROM breaches
WINDOW alert AS (PARTITION BY sym, session_date, direction)
QUALIFY row_number() OVER (alert ORDER BY time_ms, tick_id) = 1
