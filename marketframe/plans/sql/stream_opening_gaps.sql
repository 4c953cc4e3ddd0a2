SELECT sym AS ticker, session_date AS date, price AS open, prev_close,
    price / nullif(prev_close, 0) - 1 AS open_to_yday_close_return,
    open_to_yday_close_return / nullif(stdev_1d, 0) AS open_to_yday_close_return_scaled
FROM $ticks_with_baseline
WHERE is_regular
QUALIFY row_number() OVER (PARTITION BY sym, session_date ORDER BY time_ms, tick_id) = 1
