-- Each clean tick with its symbol's last close before the session, and the volatility then.
SELECT ticks.*, close AS prev_close, stdev_1d
FROM $clean_ticks AS ticks
ASOF JOIN (SELECT * FROM $technicals WHERE close IS NOT NULL)
    ON sym = ticker AND session_date > date
