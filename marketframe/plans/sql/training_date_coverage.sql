WITH counted AS (
    SELECT ticker, date, total_return_5d_fwd_scaled AS label,
        42 - list_count([*COLUMNS(* EXCLUDE (ticker, date))]) AS n_nulls
    FROM $inference_dataset
)
SELECT
    date,
    count(*) AS n_tickers,
    count(*) FILTER (n_nulls > 0) AS n_incomplete,
    count(*) FILTER (label IS NULL) AS n_missing_label,
    sum(n_nulls)::BIGINT AS n_null_values,
    first(ticker ORDER BY n_nulls DESC, ticker) FILTER (n_nulls > 0) AS worst_ticker,
    n_incomplete = 0 AS is_complete
FROM counted
GROUP BY date
