SELECT row_number() OVER (ORDER BY order_date NULLS LAST, region NULLS LAST, order_id NULLS LAST) AS position,
  order_id, order_date, region, sales
FROM history_orders
