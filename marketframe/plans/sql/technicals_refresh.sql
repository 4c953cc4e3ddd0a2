WITH earlier_bars AS (SELECT * FROM daily_bars WHERE received_on < DATE '2018-10-25'),
old AS (
    WITH daily_bars AS (SELECT * FROM earlier_bars)
    SELECT ticker, date, [*COLUMNS(* EXCLUDE (ticker, date))] AS old_values FROM $technicals
),
new AS (SELECT *, [*COLUMNS(* EXCLUDE (ticker, date))] AS new_values FROM $technicals)
SELECT
    ticker, date,
    CASE WHEN old_values IS NULL THEN 'insert' WHEN new_values IS NULL THEN 'delete'
         ELSE 'update' END AS action,
    close, chg_pct_1d, mov_avg_100d, stdev_1d
FROM old FULL JOIN new USING (ticker, date)
WHERE action <> 'update' OR list_bool_or([
    (pair[1] IS NULL) <> (pair[2] IS NULL) OR abs(pair[1] - pair[2]) > 1e-9
    FOR pair IN list_zip(old_values, new_values)
])
