WITH ticks AS $clean_ticks,
levels AS (
    SELECT session_date AS day, time_ms AS since_ms, last(price ORDER BY tick_id) AS vix_price
    FROM ticks
    WHERE sym = 'VIX'
    GROUP BY ALL
)
SELECT tick_id, sym, session_date, time_ms, price, vix_price,
    time_ms::BIGINT - since_ms AS vix_age_ms
FROM ticks ASOF LEFT JOIN levels ON session_date = day AND time_ms >= since_ms
WHERE sym <> 'VIX'
