SELECT ticker, date, close, high, low, open FROM $bar_panel ORDER BY date, ticker
