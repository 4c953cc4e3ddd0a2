WITH changes AS (SELECT ticker, date, chg_pct_1d AS y FROM $technicals),
vix AS (SELECT date, y AS x FROM changes WHERE ticker = 'VIX')
SELECT ticker, date,
    CASE WHEN min(y) OVER w = max(y) OVER w THEN 0
         ELSE covar_samp(x, y) OVER w / var_samp(x) OVER w END AS beta,
    CASE WHEN min(y) OVER w < max(y) OVER w THEN corr(x, y) OVER w END AS correlation
FROM changes JOIN vix USING (date)
WHERE ticker IN (SELECT ticker FROM instruments WHERE in_universe)
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 59 PRECEDING)
QUALIFY count(x + y) OVER w = 60 AND min(x) OVER w < max(x) OVER w
