SELECT tick_id, session_date, time_ms, sym, price FROM trade_ticks WHERE sym IN ('ZQALU', 'ZQDIM')
