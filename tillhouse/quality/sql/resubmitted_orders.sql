SELECT order_id, first_value(order_id) OVER (purchase ORDER BY ingest_seq) AS original_order_id,
  customer_id, sales, count(*) OVER purchase AS group_size
FROM (SELECT * FROM order_records QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1)
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL AND isfinite(quantity) AND isfinite(sales)
WINDOW purchase AS (PARTITION BY customer_id, product_id, order_date, quantity, sales)
QUALIFY ingest_seq > min(ingest_seq) OVER purchase
