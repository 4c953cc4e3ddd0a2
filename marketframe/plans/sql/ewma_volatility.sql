WITH histories AS (
    SELECT ticker, date,
        list(pow(chg_pct_1d / 100, 2)) FILTER (chg_pct_1d IS NOT NULL)
            OVER (PARTITION BY ticker ORDER BY date) AS squares
    FROM $technicals
)
SELECT ticker, date,
    CASE WHEN len(squares) > 0
         THEN sqrt(list_reduce(squares, lambda variance, square: 0.94 * variance + 0.06 * square))
         END AS ewma_volatility
FROM histories
