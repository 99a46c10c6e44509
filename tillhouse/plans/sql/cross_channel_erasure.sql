WITH orders AS (
  SELECT 'order_records' AS channel, 0 AS turn, ingest_seq, order_id::VARCHAR AS order_id,
    nullif(customer_id, '') AS customer_id, nullif(region, '') AS region, order_date
  FROM history_orders
  UNION ALL SELECT 'order_feed', 1, ingest_seq, order_id, customer_id, region, order_date FROM feed_orders
),
judged AS (
  SELECT *, row_number() OVER (ORDER BY turn, ingest_seq) AS arrival, customer_id IS NULL
    OR coalesce(DATE '2026-04-01' - max(order_date) OVER (PARTITION BY customer_id) <= 365, true) AS stays
  FROM orders
),
raw AS (
  SELECT 'order_records' AS channel, order_id::VARCHAR AS order_id, customer_id FROM order_records
  UNION ALL SELECT 'order_feed', order_id, customer_id FROM feed_rows
),
copies AS (
  SELECT channel, order_id, count(*) AS copies FROM raw
  WHERE NOT EXISTS (FROM judged WHERE NOT stays AND judged.customer_id = raw.customer_id) GROUP BY ALL
),
regions AS (
  SELECT region, row_number() OVER (ORDER BY min(arrival))::INTEGER AS region_id FROM judged WHERE stays GROUP BY region
)
SELECT j.channel, region_id, strftime(order_date, '%Y') AS year, strftime(order_date, '%m') AS month, j.region,
  count(*) AS orders, sum(copies)::BIGINT AS bronze_rows
FROM judged j
JOIN regions r ON r.region IS NOT DISTINCT FROM j.region
JOIN copies c ON c.channel = j.channel AND c.order_id IS NOT DISTINCT FROM j.order_id
WHERE stays GROUP BY ALL
