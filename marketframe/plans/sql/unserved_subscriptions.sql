WITH traded AS (SELECT DISTINCT sym FROM trade_ticks)
SELECT DISTINCT subscriber_id, table_name, sym,
    CASE WHEN table_name IS DISTINCT FROM 'trade' THEN 'unknown_table'
         WHEN sym IS NULL THEN 'no_symbol'
         WHEN sym = '*' OR sym IN (SELECT sym FROM traded) THEN NULL
         WHEN upper(trim(sym, ' ')) IN (SELECT sym FROM traded) THEN 'misspelt'
         ELSE 'never_traded' END AS reason
FROM subscriptions
WHERE reason IS NOT NULL
