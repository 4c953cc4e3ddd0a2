-- Each tick with a symbol and a valid price once, with its full time.
SELECT *,
    session_date + to_milliseconds(time_ms) AS tick_time,
    time_ms >= 34200000 AND time_ms < 57600000 AS is_regular
FROM $stream_unique_ticks
WHERE sym IS NOT NULL AND isfinite(price) AND price > 0
