WITH scenarios AS (
    SELECT ticker, date, coalesce(chg_pct_1d, 0) AS change
    FROM $technicals
    QUALIFY dense_rank() OVER (ORDER BY date DESC) <= 250
),
profits AS (
    SELECT account_id, date, sum(value * change / 100) AS profit
    FROM $valued_holdings JOIN scenarios USING (ticker)
    WHERE value IS NOT NULL
    GROUP BY account_id, date
)
SELECT account_id,
    -worst[3] AS value_at_risk,
    -(worst[1] + worst[2] + worst[3]) / 3 AS expected_shortfall
FROM (SELECT account_id, list(profit ORDER BY profit) AS worst FROM profits GROUP BY account_id)
