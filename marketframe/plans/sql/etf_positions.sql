SELECT * REPLACE (CASE WHEN NOT isnan(shares) THEN shares END AS shares)
FROM account_positions
WHERE sec_type = 'STK'
  AND ticker IN (SELECT ticker FROM instruments WHERE is_traded)
  AND shares IS DISTINCT FROM 0
