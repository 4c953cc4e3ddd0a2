SELECT msg_id, pos,
    session_date + to_milliseconds(time_ms) AS tick_time,
    try(decode(unhex(sym_hex))) AS ticker,
    price,
    CASE WHEN is_null THEN 'null_tick'
         WHEN time_ms IS NULL THEN 'no_time'
         WHEN sym_hex IS NULL THEN 'no_symbol'
         WHEN ticker IS NULL THEN 'bad_encoding' END AS problem
FROM $unpack_updates
