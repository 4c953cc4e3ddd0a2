SELECT DISTINCT ON (tick_id) tick_id, session_date, time_ms, sym, price FROM trade_ticks
