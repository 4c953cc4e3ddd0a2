WITH merged AS $merge_duplicate_bars,
grid AS (
    SELECT ticker, unnest((SELECT list(DISTINCT date) FROM merged)) AS date
    FROM (SELECT DISTINCT ticker FROM merged)
)
SELECT ticker, date, open, high, low, close, merged.ticker IS NOT NULL AS has_bar
FROM grid LEFT JOIN merged USING (ticker, date)
