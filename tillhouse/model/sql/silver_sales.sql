SELECT ingest_seq, order_id, customer_id, product_id, region, order_date, quantity, sales, profit,
  category, sub_category, revenue, customer_segment
FROM feed_orders
