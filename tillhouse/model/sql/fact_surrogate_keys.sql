SELECT order_id,
  dense_rank() OVER (ORDER BY customer_id NULLS LAST) AS customer_key,
  dense_rank() OVER (ORDER BY product_id NULLS LAST) AS product_key,
  (dense_rank() OVER (ORDER BY region NULLS LAST))::INTEGER AS region_id,
  sales
FROM history_orders
