WITH cells AS (
    UNPIVOT (SELECT * FROM $feature_matrix WHERE total_return_5d_fwd IS NOT NULL)
    ON total_return_1d_bk_0d, total_return_5d_bk_0d, total_return_20d_bk_0d,
        px_last_to_mov_avg_100d, open_to_yday_close_return
    INTO NAME feature VALUE value
),
ranked AS (
    SELECT date, feature,
        (rank() OVER by_x + count(*) OVER by_x) / 2 AS x,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS y
    FROM cells
    WINDOW by_x AS (PARTITION BY date, feature ORDER BY round(value, 10)),
        by_y AS (PARTITION BY date, feature ORDER BY round(total_return_5d_fwd, 10))
)
SELECT date, feature, count(*) AS n_funds,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 12) END AS rank_correlation
FROM ranked
GROUP BY date, feature
HAVING n_funds >= 3
