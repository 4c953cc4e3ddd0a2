SELECT tick_id, sym, session_date, time_ms, price, median(price) OVER nearby AS neighbour_median
FROM $clean_ticks
WINDOW nearby AS (
    PARTITION BY sym, session_date ORDER BY time_ms, tick_id
    ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY count(price) OVER nearby >= 4
    AND (price > 2 * neighbour_median OR price < neighbour_median / 2)
