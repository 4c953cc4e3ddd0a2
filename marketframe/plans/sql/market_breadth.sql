SELECT
    date,
    count(*) AS n_funds,
    count(*) FILTER (chg_pct_1d > 0) AS n_advancing,
    count(*) FILTER (chg_pct_1d < 0) AS n_declining,
    (sum(n_advancing - n_declining) OVER (ORDER BY date))::BIGINT AS advance_decline_line,
    median(chg_pct_1d) AS median_change,
    count(*) FILTER (close - mov_avg_100d > 1e-9) AS n_above_average
FROM $fund_technicals
WHERE close IS NOT NULL
GROUP BY date
