WITH own AS (
    SELECT
        ticker, date, open,
        open / nullif(lag(close) OVER w, 0) - 1 AS open_to_yday_close_return,
        open_to_yday_close_return / nullif(stdev_1d, 0) AS open_to_yday_close_return_scaled,
        close / nullif(open, 0) - 1 AS close_to_open_return,
        close_to_open_return / nullif(stdev_1d, 0) AS close_to_open_return_scaled,
        stdev_1d
    FROM $technicals
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
vix AS (
    SELECT date, open / 100 AS vix_open, COLUMNS('.*return.*|stdev_1d') AS "vix_\0"
    FROM own
    WHERE ticker = 'VIX'
)
SELECT *
FROM own LEFT JOIN vix USING (date)
WHERE ticker IN (SELECT ticker FROM instruments WHERE in_universe)
