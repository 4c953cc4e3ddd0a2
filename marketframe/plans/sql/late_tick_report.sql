WITH ticks AS (
    SELECT sym, session_date, tick_id, epoch_ms(session_date) + time_ms AS at_ms
    FROM trade_ticks
    WHERE sym IS NOT NULL
),
delayed AS (
    SELECT *, max(at_ms) OVER (PARTITION BY sym ORDER BY tick_id) - at_ms AS delay FROM ticks
)
SELECT sym, session_date,
    count(DISTINCT tick_id) AS n_ticks,
    count(*) - n_ticks AS n_replayed,
    count(DISTINCT tick_id) FILTER (delay > 0) AS n_late,
    max(delay) AS max_delay_ms
FROM delayed
GROUP BY sym, session_date
