WITH good_ticks AS (SELECT * FROM trade_ticks ANTI JOIN $bad_prints USING (tick_id)),
tick_bars AS (
    WITH trade_ticks AS (SELECT * FROM good_ticks)
    SELECT *, strptime(bar_date, '%Y%m%d')::DATE AS date FROM $stream_daily_bars
),
broker AS (SELECT * FROM $bar_panel WHERE has_bar),
added AS (
    SELECT * FROM tick_bars ANTI JOIN broker USING (ticker, date)
    WHERE ticker IN (SELECT ticker FROM instruments WHERE is_loaded)
      AND date > (SELECT min(date) FROM broker WHERE ticker = tick_bars.ticker AND close NOT NULL)
),
all_bars AS (SELECT * FROM daily_bars UNION ALL BY NAME SELECT * EXCLUDE (date) FROM added),
provisional AS (WITH daily_bars AS (SELECT * FROM all_bars) SELECT * FROM $technicals)
SELECT ticker, date,
    CASE WHEN n_ticks > 0 THEN 'ticks' WHEN has_bar THEN 'broker' ELSE 'none' END AS source,
    open, high, low, close, chg_pct_1d, mov_avg_5d, mov_avg_100d, stdev_1d
FROM provisional
LEFT JOIN added USING (ticker, date)
LEFT JOIN (SELECT ticker, date, has_bar FROM broker) USING (ticker, date)
