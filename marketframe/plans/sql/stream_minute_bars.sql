SELECT sym, date_trunc('minute', tick_time) AS minute_start,
    first(price ORDER BY tick_time, tick_id) AS open,
    max(price) AS high,
    min(price) AS low,
    last(price ORDER BY tick_time, tick_id) AS close,
    count(*) AS n_ticks
FROM $clean_ticks
GROUP BY sym, minute_start
