SELECT order_id, o.customer_id, o.product_id, region, order_date, sales, c.customer_segment, p.category, p.sub_category,
  (dense_rank() OVER (ORDER BY region NULLS LAST))::INTEGER AS region_id,
  year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter
FROM history_orders o
JOIN last_by_customer c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
JOIN last_by_product p ON o.product_id IS NOT DISTINCT FROM p.product_id
