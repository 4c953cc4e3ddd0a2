WITH trades AS (
    SELECT sym, tick_time, last(price ORDER BY tick_id) AS price
    FROM $clean_ticks
    GROUP BY sym, tick_time
),
stocks AS (
    SELECT account_id, ticker, CASE WHEN isfinite(shares) THEN shares END AS shares, reported_at
    FROM account_positions
    WHERE sec_type = 'STK'
)
SELECT stocks.*, tick_time AS mark_time, price AS mark_price, shares * price AS market_value
FROM stocks ASOF LEFT JOIN trades ON ticker = sym AND reported_at >= tick_time
