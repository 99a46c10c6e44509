WITH moves AS (
  SELECT lag(customer_segment) OVER in_order AS from_segment, customer_segment AS to_segment,
    order_date - lag(order_date) OVER in_order AS gap
  FROM history_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
  WINDOW in_order AS (PARTITION BY customer_id ORDER BY order_date, ingest_seq)
)
SELECT from_segment, to_segment, count(*) AS transitions,
  count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share, avg(gap) AS avg_gap_days
FROM moves WHERE from_segment IS NOT NULL GROUP BY from_segment, to_segment
