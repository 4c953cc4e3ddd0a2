SELECT sym, tick_id, tick_time, price
FROM $clean_ticks
QUALIFY row_number() OVER (PARTITION BY sym ORDER BY tick_time DESC, tick_id DESC) = 1
