SELECT customer_id, max(order_date) AS last_order_date,
  ((SELECT max(order_date) FROM history_orders) - max(order_date))::INTEGER AS recency_days,
  (SELECT max(order_date) FROM history_orders) - max(order_date) > 90 AS at_risk
FROM history_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
