SELECT order_id, customer_id, product_id, region, order_date, quantity, sales, profit, revenue FROM history_orders
