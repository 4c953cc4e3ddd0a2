SELECT ticker, date, px_last, COLUMNS('mov_avg') FROM $fund_technicals
