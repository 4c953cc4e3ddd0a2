SELECT ticker, date, close, lag(close) OVER w AS close_before, lead(close) OVER w AS close_after
FROM $merge_duplicate_bars
WHERE close > 0
WINDOW w AS (PARTITION BY ticker ORDER BY date)
QUALIFY (close > 5 * close_before AND close > 5 * close_after)
    OR (close < close_before / 5 AND close < close_after / 5)
