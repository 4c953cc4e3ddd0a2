WITH deliveries AS (
    SELECT DISTINCT subscriber_id, session_date, msg_id, pos, ticker, tick_time
    FROM $stream_decoded_ticks
    JOIN feed_messages USING (msg_id)
    JOIN subscriptions ON subscriptions.table_name = 'trade' AND sym IN (ticker, '*')
    WHERE problem IS NULL
)
SELECT subscriber_id, session_date,
    count(*) AS n_ticks,
    count(DISTINCT msg_id) AS n_messages,
    count(DISTINCT ticker) AS n_symbols,
    max(tick_time) AS last_tick_time
FROM deliveries
GROUP BY subscriber_id, session_date
