WITH own AS (
    SELECT
        ticker, date,
        px_last / nullif(mov_avg_5d, 0) - 1 AS px_last_to_mov_avg_5d,
        px_last / nullif(mov_avg_10d, 0) - 1 AS px_last_to_mov_avg_10d,
        px_last / nullif(mov_avg_30d, 0) - 1 AS px_last_to_mov_avg_30d,
        px_last / nullif(mov_avg_60d, 0) - 1 AS px_last_to_mov_avg_60d,
        px_last / nullif(mov_avg_100d, 0) - 1 AS px_last_to_mov_avg_100d,
        px_last,
        chg_pct_1d
    FROM $technicals
),
vix AS (SELECT date, COLUMNS('px_last.*|chg_pct_1d') AS "vix_\0" FROM own WHERE ticker = 'VIX')
SELECT * EXCLUDE (chg_pct_1d)
FROM own LEFT JOIN vix USING (date)
WHERE ticker IN (SELECT ticker FROM instruments WHERE in_universe)
