SELECT order_id, customer_id, product_id, region, order_date, quantity, sales, profit, revenue, update_seq
FROM (SELECT * FROM history_orders UNION ALL SELECT * FROM messages)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_seq DESC NULLS LAST) = 1
