SELECT session_date,
    count(*) AS n_trades,
    count(DISTINCT sym) AS n_symbols,
    min(tick_id) AS first_tick_id,
    max(tick_id) AS last_tick_id,
    count(*) FILTER (session_date < DATE '2018-10-31') AS n_merged
FROM trade_ticks
GROUP BY session_date
