WITH mornings AS (
    SELECT run_date, min(quote_id) FILTER (ticker = 'VIX') AS quote_id
    FROM open_quotes
    GROUP BY run_date
)
SELECT run_date, quote_id, CASE WHEN isfinite(px_open) THEN px_open END AS index_open
FROM mornings LEFT JOIN open_quotes USING (run_date, quote_id)
