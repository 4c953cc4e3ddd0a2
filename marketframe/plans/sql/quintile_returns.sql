WITH matrix AS $feature_matrix,
members AS (
    SELECT ticker, date,
        1 + 5 * (row_number() OVER (day ORDER BY round(total_return_20d_bk_0d, 10), ticker) - 1)
            // count(*) OVER day AS quintile
    FROM matrix
    WHERE total_return_20d_bk_0d IS NOT NULL AND total_return_5d_fwd IS NOT NULL
    WINDOW day AS (PARTITION BY date)
),
followed AS (
    SELECT *, lag(quintile) OVER (PARTITION BY ticker ORDER BY date) AS previous
    FROM matrix LEFT JOIN members USING (ticker, date)
)
SELECT date, quintile::INT AS quintile,
    count(*) AS n_funds,
    avg(total_return_5d_fwd) AS mean_forward_return,
    count(*) FILTER (previous IS DISTINCT FROM quintile) AS n_entrants
FROM followed
WHERE quintile IS NOT NULL
GROUP BY date, quintile
