WITH judged AS (
    SELECT run_date,
        CASE WHEN quote.date IS NULL THEN 'bad_date'
             WHEN quote.date <> run_date THEN 'wrong_day'
             WHEN quote.open IS NULL THEN 'no_price'
             WHEN bar.open IS NULL THEN 'no_bar'
             WHEN abs(quote.open - bar.open) <= 0.001 THEN 'matched'
             ELSE 'differing' END AS verdict
    FROM $typed_quotes AS quote LEFT JOIN $merge_duplicate_bars AS bar USING (ticker, date)
)
SELECT
    run_date,
    count(*) FILTER (verdict = 'bad_date') AS n_bad_date,
    count(*) FILTER (verdict = 'wrong_day') AS n_wrong_day,
    count(*) FILTER (verdict = 'no_price') AS n_no_price,
    count(*) FILTER (verdict = 'no_bar') AS n_no_bar,
    count(*) FILTER (verdict = 'matched') AS n_matched,
    count(*) FILTER (verdict = 'differing') AS n_differing
FROM judged
GROUP BY run_date
