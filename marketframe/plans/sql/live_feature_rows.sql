-- The first regular trades stand in for the table of opening quotes.
WITH open_quotes AS (
    SELECT
        min(tick_id) AS quote_id,
        session_date AS run_date,
        sym AS ticker,
        strftime(session_date, '%Y%m%d') AS bar_date,
        first(price ORDER BY time_ms, tick_id) AS px_open
    FROM $clean_ticks
    WHERE time_ms >= 34200000 AND time_ms < 57600000
    GROUP BY sym, session_date
)
SELECT
    ticker, date,
    open, open_to_yday_close_return, vix_open, vix_open_to_yday_close_return, vix_chg_pct_1d,
    COLUMNS('px_last|_bk_')
FROM $feature_matrix
WHERE date = DATE '2018-10-31'
