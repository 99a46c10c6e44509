WITH versions AS (
  SELECT date_trunc('month', order_date)::DATE AS month, sales,
    row_number() OVER (PARTITION BY order_id ORDER BY update_seq DESC NULLS LAST) = 1 AS is_final,
    count(update_seq) OVER (PARTITION BY order_id) > 0 AS is_updated
  FROM (SELECT * FROM history_orders UNION ALL SELECT * FROM latest_messages)
)
SELECT month, count(*) FILTER (is_final) AS orders, sum(sales) FILTER (is_final) AS total_sales, bool_or(is_updated) AS touched
FROM versions GROUP BY month HAVING orders > 0
