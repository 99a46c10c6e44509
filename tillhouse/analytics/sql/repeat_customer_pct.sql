SELECT region, year, count(*) AS customers, count(*) FILTER (orders > 1) AS repeat_customers,
  100 * repeat_customers / customers AS repeat_pct
FROM (
  SELECT region, year(order_date)::INTEGER AS year, customer_id, count(*) AS orders
  FROM history_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
GROUP BY region, year
