WITH days AS (
  SELECT product_id, order_date AS valid_from, arg_max(category, ingest_seq) AS category
  FROM history_orders WHERE product_id IS NOT NULL AND category IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
),
changes AS (
  SELECT * FROM days QUALIFY category IS DISTINCT FROM lag(category) OVER (PARTITION BY product_id ORDER BY valid_from)
)
SELECT product_id, (row_number() OVER by_date)::INT AS version, category, valid_from,
  lead(valid_from) OVER by_date AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW by_date AS (PARTITION BY product_id ORDER BY valid_from)
