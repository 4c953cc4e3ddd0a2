WITH sides AS (
    SELECT session_date + to_milliseconds(time_ms) AS tick_time, sym AS ticker, price AS quoted,
        true AS is_published
    FROM $stream_unique_ticks
    WHERE session_date IN (SELECT session_date FROM feed_messages)
    UNION ALL
    SELECT tick_time, ticker, price, false FROM $stream_decoded_ticks
)
SELECT tick_time, ticker, CASE WHEN isfinite(quoted) THEN quoted END AS price,
    count(*) FILTER (is_published) AS n_published,
    count(*) FILTER (NOT is_published) AS n_received
FROM sides
GROUP BY tick_time, ticker, price
HAVING n_published <> n_received
