SELECT msg_id, session_date, pos, tick IS NULL AS is_null,
    tick.time_ms, hex(tick.sym) AS sym_hex, tick.price
FROM (
    SELECT *, (generate_subscripts(ticks, 1) - 1)::INT AS pos, unnest(ticks) AS tick
    FROM feed_messages
    WHERE item_count = 3 AND tag = 'upd'
)
