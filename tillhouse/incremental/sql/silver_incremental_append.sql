SELECT order_id, customer_id, product_id, region, order_date, quantity, sales, profit, category, sub_category,
  revenue, customer_segment, batch_date AS loaded_batch
FROM (SELECT * FROM history_orders UNION ALL SELECT * FROM messages)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date NULLS FIRST, update_seq) = 1
