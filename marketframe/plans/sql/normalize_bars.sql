SELECT * EXCLUDE (bar_date), CASE WHEN date IS NULL THEN bar_date END AS bad_date
FROM $typed_bars
