WITH prices AS (
    SELECT sym AS ticker, session_date, last(price ORDER BY time_ms, tick_id) AS price
    FROM $clean_ticks
    GROUP BY ALL
),
sessions AS (SELECT DISTINCT session_date FROM prices),
known_closes AS (
    SELECT ticker, session_date, date, favg(close) AS close
    FROM $normalize_bars JOIN sessions ON received_on < session_date AND date < session_date
    GROUP BY ALL
),
bases AS (
    SELECT ticker, session_date, arg_max(close, date) AS base
    FROM known_closes
    WHERE close > 0
    GROUP BY ALL
)
SELECT account_id, session_date,
    count(*) AS n_positions,
    count(*) - count(price - base) AS n_unpriced,
    coalesce(sum(shares * (price - base)), 0) AS profit
FROM $etf_positions
JOIN sessions ON reported_at::DATE <= session_date
LEFT JOIN prices USING (ticker, session_date)
LEFT JOIN bases USING (ticker, session_date)
WHERE isfinite(shares)
GROUP BY ALL
