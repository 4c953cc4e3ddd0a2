WITH entries AS (
    SELECT translate(
        trim(field_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS entry
    FROM field_list
),
cells AS (UNPIVOT $fund_technicals ON COLUMNS(* EXCLUDE (ticker, date)) INTO NAME field VALUE value)
SELECT * FROM cells
WHERE EXISTS (SELECT 1 FROM entries WHERE entry <> '' AND contains(field, entry))
