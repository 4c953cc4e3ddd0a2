-- The bar panel with its filled closes and quoted changes.
WITH filled AS (
    SELECT *,
        last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date) AS filled_close
    FROM $bar_panel
),
moved AS (
    SELECT *, filled_close / nullif(lag(filled_close) OVER w, 0) - 1 AS r
    FROM filled
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT * EXCLUDE (r),
    CASE WHEN ticker = 'VIX' THEN round_even(r * 10000, 0) / 10000 * 100
         ELSE round_even(r * 100 * 10000, 0) / 10000 END AS chg_pct_1d
FROM moved
