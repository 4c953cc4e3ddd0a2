WITH placed AS (
    SELECT ticker, date, total_return_20d_bk_0d AS trailing_return,
        row_number() OVER (PARTITION BY ticker ORDER BY date) AS session,
        row_number() OVER (
            PARTITION BY date ORDER BY round(total_return_20d_bk_0d, 10) DESC NULLS LAST, ticker
        )::INT AS place
    FROM $return_features
)
SELECT date, place, ticker, trailing_return,
    session - coalesce(max(CASE WHEN place > 10 OR trailing_return IS NULL THEN session END)
        OVER (PARTITION BY ticker ORDER BY date), 0) AS streak
FROM placed
QUALIFY place <= 10 AND trailing_return IS NOT NULL
