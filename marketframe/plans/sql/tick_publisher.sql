WITH wishes AS (
    SELECT subscriber_id, list(sym) AS symbols
    FROM subscriptions
    WHERE table_name = 'trade'
    GROUP BY subscriber_id
)
SELECT subscriber_id, tick_id, session_date, time_ms, sym, price
FROM trade_ticks JOIN wishes ON list_contains(symbols, '*') OR list_contains(symbols, sym)
