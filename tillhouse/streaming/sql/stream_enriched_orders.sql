SELECT update_seq, m.order_id, m.customer_id, m.product_id, c.customer_segment, p.category, p.sub_category,
  EXISTS (SELECT 1 FROM order_records r WHERE r.order_id = m.order_id) AS known_order
FROM messages m
LEFT JOIN last_by_customer c ON c.customer_id = m.customer_id
LEFT JOIN last_by_product p ON p.product_id = m.product_id
