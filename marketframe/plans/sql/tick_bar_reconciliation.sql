SELECT ticker, date,
    count(*) AS n_ticks,
    last(price ORDER BY time_ms, tick_id) AS tick_close,
    close AS bar_close,
    tick_close / nullif(close, 0) - 1 AS close_gap,
    count(*) FILTER (price - high > 0.001 OR low - price > 0.001) AS n_outside
FROM $clean_ticks JOIN $merge_duplicate_bars ON sym = ticker AND session_date = date
WHERE is_regular
GROUP BY ticker, date, close
