SELECT sym AS ticker, strftime(session_date, '%Y%m%d') AS bar_date,
    first(price ORDER BY time_ms, tick_id) AS px_open,
    max(price) AS px_high,
    min(price) AS px_low,
    last(price ORDER BY time_ms, tick_id) AS px_close,
    count(*) AS n_ticks
FROM $clean_ticks
WHERE is_regular
GROUP BY sym, session_date
