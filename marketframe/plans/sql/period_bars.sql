WITH rolled AS (
    SELECT
        ticker, period, date_trunc(period, date)::DATE AS period_start,
        first(open ORDER BY date) FILTER (open IS NOT NULL) AS open,
        max(high) AS high,
        min(low) AS low,
        last(close ORDER BY date) FILTER (close IS NOT NULL) AS close,
        count(*) AS n_bars
    FROM (SELECT *, unnest(['week', 'month']) AS period FROM $merge_duplicate_bars)
    GROUP BY ALL
)
SELECT *, close / nullif(lag(close) OVER w, 0) - 1 AS period_return
FROM rolled
WINDOW w AS (PARTITION BY ticker, period ORDER BY period_start)
