SELECT order_id, nullif(customer_id, '') AS customer_id, nullif(product_id, '') AS product_id,
  nullif(region, '') AS region, order_date, quantity, sales, profit, nullif(category, '') AS category,
  nullif(sub_category, '') AS sub_category, revenue, customer_segment
FROM history_orders
