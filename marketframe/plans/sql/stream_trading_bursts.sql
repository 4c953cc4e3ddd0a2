WITH marked AS (
    SELECT *, tick_time > lag(tick_time) OVER w + INTERVAL 5 MINUTE AS is_new
    FROM $clean_ticks
    WINDOW w AS (PARTITION BY sym ORDER BY tick_time, tick_id)
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY sym ORDER BY tick_time, tick_id) AS burst
    FROM marked
)
SELECT sym, min(tick_time) AS burst_start, max(tick_time) AS burst_end,
    count(*) AS n_ticks, max(price) AS high, min(price) AS low
FROM numbered
GROUP BY sym, burst
