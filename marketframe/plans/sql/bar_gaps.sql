WITH flanked AS (
    SELECT ticker, date, close,
        max(CASE WHEN close IS NOT NULL THEN date END) OVER w AS last_closed_on,
        lag(close IGNORE NULLS) OVER w AS close_before,
        lead(close IGNORE NULLS) OVER w AS close_after
    FROM $bar_panel
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS n_dates,
    close_before, close_after
FROM flanked
WHERE close IS NULL AND last_closed_on IS NOT NULL
GROUP BY ticker, last_closed_on, close_before, close_after
