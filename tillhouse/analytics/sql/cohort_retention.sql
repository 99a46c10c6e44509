WITH dated AS (
  SELECT customer_id, order_date, sales, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort
  FROM history_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, order_date)::INTEGER AS months_since, cohort_size,
  count(DISTINCT customer_id) AS active_customers, sum(sales) AS total_sales, active_customers / cohort_size AS retention
FROM dated JOIN sizes USING (cohort) GROUP BY cohort, months_since, cohort_size
