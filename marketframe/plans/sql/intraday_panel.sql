WITH marked AS (
    SELECT sym, session_date, mark_ms,
        last(price ORDER BY time_ms, tick_id) FILTER (time_ms <= mark_ms) AS price
    FROM (
        SELECT *, unnest(generate_series(36000000, 57600000, 1800000)) AS mark_ms FROM $clean_ticks
    )
    GROUP BY ALL
)
SELECT sym, session_date + to_milliseconds(mark_ms) AS mark_time, price,
    price / lag(price) OVER (PARTITION BY sym, session_date ORDER BY mark_ms) - 1 AS interval_return
FROM marked
