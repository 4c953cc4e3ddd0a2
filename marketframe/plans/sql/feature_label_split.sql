SELECT * FROM (
    SELECT
        ticker, date,
        total_return_1d_bk_0d_scaled, total_return_5d_bk_0d_scaled, total_return_20d_bk_0d_scaled,
        total_return_20d_bk_20d_scaled, px_last_to_mov_avg_100d, open_to_yday_close_return,
        vix_open, total_return_5d_fwd_scaled
    FROM $inference_dataset
)
WHERE COLUMNS(*) IS NOT NULL
