SELECT ticker, date,
    CASE WHEN mov_avg_10d > mov_avg_30d THEN 'up' ELSE 'down' END AS direction,
    px_last, mov_avg_10d, mov_avg_30d
FROM $fund_technicals
WHERE mov_avg_10d <> mov_avg_30d
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY date)
