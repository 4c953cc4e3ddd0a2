WITH by_regime AS (
    SELECT ticker AS fund, total_return_5d_fwd AS gain,
        unnest(['all', CASE WHEN vix_px_last < 13 THEN 'calm'
                            WHEN vix_px_last >= 18 THEN 'stressed' ELSE 'normal' END]) AS regime
    FROM $feature_matrix
    WHERE vix_px_last IS NOT NULL AND total_return_5d_fwd IS NOT NULL
)
SELECT scope, CASE WHEN scope = 'fund' THEN fund ELSE '' END AS ticker, regime,
    count(*) AS n_rows,
    avg(gain) AS mean_return,
    stddev_samp(gain) AS stdev_return,
    avg((gain > 1e-10)::INT) AS hit_rate
FROM (SELECT *, unnest(['fund', 'universe']) AS scope FROM by_regime)
GROUP BY ALL
