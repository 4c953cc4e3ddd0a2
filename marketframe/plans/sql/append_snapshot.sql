SELECT ticker, date, open, high, low, close FROM $history_snapshot
UNION ALL BY NAME
SELECT ticker, date, open FROM $open_snapshot
