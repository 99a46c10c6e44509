SELECT DISTINCT product_id, category, sub_category FROM history_orders
