SELECT ticker, date, filled_close, chg_pct_1d FROM $panel_changes
