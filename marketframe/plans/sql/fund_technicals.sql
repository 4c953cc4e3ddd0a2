-- The technicals of the fund universe.
SELECT * FROM $technicals WHERE ticker IN (SELECT ticker FROM instruments WHERE in_universe)
