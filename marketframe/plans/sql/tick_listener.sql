SELECT msg_id, pos, tick_time, ticker, price
FROM $stream_decoded_ticks
WHERE ticker IN ('ZQBEN', 'ZQGÖM')
