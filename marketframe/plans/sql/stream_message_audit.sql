SELECT
    session_date,
    CASE WHEN item_count IS DISTINCT FROM 3 THEN 'wrong_shape'
         WHEN tag IS DISTINCT FROM 'upd' THEN 'other_tag'
         WHEN size = 0 THEN 'empty'
         ELSE 'accepted' END AS outcome,
    count(*) AS n_messages,
    count(*) FILTER (msg_type IS DISTINCT FROM 'ASYNC') AS n_not_async,
    count(error_text) AS n_errors,
    sum(size)::BIGINT AS n_ticks,
    max(size) AS largest_batch
FROM (SELECT *, coalesce(len(ticks), 0) AS size FROM feed_messages)
GROUP BY session_date, outcome
