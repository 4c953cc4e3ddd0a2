WITH fields AS (SELECT ticker, date, chg_pct_1d, mov_avg_30d, open, px_last FROM $technicals)
SELECT
    date,
    max(CASE WHEN ticker = 'VIX' THEN COLUMNS(* EXCLUDE (ticker, date)) END) AS "vix__\0",
    max(CASE WHEN ticker = 'ZQALU' THEN COLUMNS(* EXCLUDE (ticker, date)) END) AS "zqalu__\0",
    max(CASE WHEN ticker = 'ZQBEN' THEN COLUMNS(* EXCLUDE (ticker, date)) END) AS "zqben__\0",
    max(CASE WHEN ticker = 'ZQCOR' THEN COLUMNS(* EXCLUDE (ticker, date)) END) AS "zqcor__\0"
FROM fields
GROUP BY date
