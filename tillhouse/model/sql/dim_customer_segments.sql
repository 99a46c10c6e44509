SELECT DISTINCT customer_id, customer_segment FROM history_orders
