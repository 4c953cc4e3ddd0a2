SELECT sym, time_bucket(INTERVAL 5 MINUTE, tick_time) - to_minutes(earlier) AS interval_start,
    count(*) AS n_ticks,
    avg(price) AS mov_avg,
    last(price ORDER BY tick_time, tick_id) AS px_last,
    CASE WHEN abs(px_last / mov_avg - 1) < 1e-10 THEN 0
         ELSE px_last / mov_avg - 1 END AS px_last_to_mov_avg
FROM (SELECT *, unnest([0, 5, 10]) AS earlier FROM $clean_ticks)
GROUP BY sym, interval_start
