SELECT update_seq, batch_date, order_id, sent_at, behind // 1000000 AS seconds_behind
FROM (
  SELECT *, epoch_us((SELECT max(sent_at) FROM order_updates e WHERE e.batch_date < m.batch_date)) - epoch_us(sent_at) AS behind
  FROM messages m
)
WHERE behind > 24 * 3600 * 1000000::BIGINT
