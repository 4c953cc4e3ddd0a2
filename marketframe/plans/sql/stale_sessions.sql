SELECT
    date,
    count(*) AS n_tickers,
    count(close) AS n_closes,
    count(*) FILTER (chg_pct_1d = 0) AS n_unchanged,
    n_unchanged = n_tickers AND n_closes > 0 AS is_stale
FROM $panel_changes
GROUP BY date
