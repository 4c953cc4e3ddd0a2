SELECT
    account_id,
    count(*) AS n_positions,
    count(*) FILTER (price IS NULL) AS n_unpriced,
    coalesce(sum(shares * price) FILTER (shares > 0), 0) AS long_value,
    coalesce(sum(shares * price) FILTER (shares < 0), 0) AS short_value,
    max(tick_time) AS last_tick_time
FROM $etf_positions LEFT JOIN $stream_last_price ON ticker = sym
WHERE isfinite(shares)
GROUP BY account_id
