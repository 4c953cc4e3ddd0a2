SELECT
    ticker,
    count(total_return_5d_fwd_scaled) AS n_labels,
    count(date) - n_labels AS n_missing,
    min(date) FILTER (total_return_5d_fwd_scaled IS NOT NULL) AS first_label_date,
    max(date) FILTER (total_return_5d_fwd_scaled IS NOT NULL) AS last_label_date,
    n_labels > 0 AS is_eligible
FROM instruments LEFT JOIN $feature_matrix USING (ticker)
WHERE in_universe
GROUP BY ticker
