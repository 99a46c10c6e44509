WITH days AS (
  SELECT customer_id, order_date, arg_max(customer_segment, ingest_seq) AS customer_segment
  FROM history_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
),
starts AS (
  SELECT * FROM days
  QUALIFY customer_segment IS DISTINCT FROM lag(customer_segment) OVER (PARTITION BY customer_id ORDER BY order_date)
)
SELECT customer_id, (row_number() OVER by_date)::INTEGER AS version, customer_segment, order_date AS valid_from,
  lead(order_date) OVER by_date AS valid_to, lead(order_date) OVER by_date IS NULL AS is_current
FROM starts WINDOW by_date AS (PARTITION BY customer_id ORDER BY order_date)
