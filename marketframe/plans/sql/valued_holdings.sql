-- Each account's holding of a traded fund at its latest close.
WITH closes AS (
    SELECT ticker, last(close ORDER BY date) AS close
    FROM $merge_duplicate_bars
    WHERE close IS NOT NULL
    GROUP BY ticker
)
SELECT account_id, ticker, sum(shares) * close AS value
FROM $etf_positions LEFT JOIN closes USING (ticker)
WHERE isfinite(shares)
GROUP BY account_id, ticker, close
