WITH requests(request, is_training, first_date, last_date) AS (
    VALUES ('fit', true, DATE '2018-01-01', DATE '2018-05-31'),
           ('holdout', true, DATE '2018-07-02', DATE '2018-10-31'),
           ('review', false, DATE '2018-07-02', DATE '2018-10-31'),
           ('today', false, DATE '2018-10-31', DATE '2018-10-31')
),
eligible AS (
    SELECT ticker, date, px_last_to_mov_avg_100d, total_return_20d_bk_60d_scaled, vix_open,
        total_return_20d_fwd_scaled, total_return_1d_fwd
    FROM $feature_matrix
    QUALIFY count(total_return_20d_fwd_scaled) OVER (PARTITION BY ticker) > 0
),
complete AS (SELECT ticker, date FROM eligible WHERE COLUMNS(*) IS NOT NULL)
SELECT request, eligible.*
FROM requests JOIN eligible ON date BETWEEN first_date AND last_date
WHERE NOT is_training
   OR date NOT IN (SELECT date FROM eligible ANTI JOIN complete USING (ticker, date))
