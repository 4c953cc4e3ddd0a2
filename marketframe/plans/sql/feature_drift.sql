WITH cells AS (
    SELECT
        feature,
        date >= DATE '2018-10-03' AS is_recent,
        sign(value) * round(50 * ln(1 + abs(value) / 1e-4))::BIGINT AS bin
    FROM (SELECT * EXCLUDE (total_return_5d_fwd_scaled) FROM $inference_dataset)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (ticker, date))))
),
shares AS (
    SELECT *,
        count(bin) FILTER (is_recent) OVER up_to_bin
            / nullif(count(bin) FILTER (is_recent) OVER whole, 0) AS recent,
        count(bin) FILTER (NOT is_recent) OVER up_to_bin
            / nullif(count(bin) FILTER (NOT is_recent) OVER whole, 0) AS earlier
    FROM cells
    WINDOW whole AS (PARTITION BY feature), up_to_bin AS (PARTITION BY feature ORDER BY bin)
)
SELECT
    feature,
    count(bin) FILTER (NOT is_recent) AS n_earlier,
    count(bin) FILTER (is_recent) AS n_recent,
    count(*) FILTER (is_recent AND bin IS NULL) AS n_recent_missing,
    max(abs(recent - earlier)) AS distance
FROM shares
GROUP BY feature
