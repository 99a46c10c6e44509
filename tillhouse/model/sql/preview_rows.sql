SELECT (row_number() OVER (ORDER BY order_id NULLS LAST))::INTEGER AS position,
  order_id, customer_id, product_id, region, order_date, quantity, sales, profit, revenue
FROM history_orders QUALIFY position <= 10
