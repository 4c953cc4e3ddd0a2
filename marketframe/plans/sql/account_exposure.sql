SELECT
    account_id,
    count(*) AS n_holdings,
    count(*) FILTER (value IS NULL) AS n_unvalued,
    coalesce(sum(value) FILTER (value > 0), 0) AS long_value,
    coalesce(sum(value) FILTER (value < 0), 0) AS short_value,
    max(abs(value)) / nullif(long_value - short_value, 0) AS top_weight
FROM $valued_holdings
GROUP BY account_id
