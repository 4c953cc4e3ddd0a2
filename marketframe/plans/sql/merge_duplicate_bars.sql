-- favg compensates for rounding, which would add up over many copies of a bar.
SELECT ticker, date, favg(open) AS open, favg(high) AS high, favg(low) AS low, favg(close) AS close
FROM $normalize_bars
WHERE date IS NOT NULL AND coalesce(open, high, low, close) IS NOT NULL
GROUP BY ticker, date
