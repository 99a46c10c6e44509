WITH customers AS (
  SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
    count(*) AS orders, sum(exact_sales) AS spend, count(*) OVER () AS n
  FROM history_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, recency_days, orders, spend::DOUBLE AS total_sales,
  (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
  (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n)::INTEGER AS f_score,
  (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n)::INTEGER AS m_score
FROM customers
