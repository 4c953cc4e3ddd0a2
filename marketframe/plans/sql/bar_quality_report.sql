WITH bars AS (
    SELECT *, date IS NOT NULL AS dated,
        count(*) OVER day AS n_copies,
        count(DISTINCT close) OVER day AS n_closes
    FROM $normalize_bars
    WINDOW day AS (PARTITION BY ticker, date)
)
SELECT
    ticker,
    count(*) AS n_rows,
    count(*) FILTER (NOT dated) AS n_bad_dates,
    count(*) FILTER (dated AND close IS NULL) AS n_missing_closes,
    count(*) FILTER (dated AND (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0)) AS n_nonpositive,
    count(*) FILTER (dated AND high < low) AS n_inverted,
    count(*) FILTER (received_on > date) AS n_late,
    count(DISTINCT date) FILTER (n_copies > 1) AS n_repeated_dates,
    count(DISTINCT date) FILTER (n_closes > 1) AS n_conflicting_dates
FROM bars
GROUP BY ticker
