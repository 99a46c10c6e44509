WITH recorded AS (
  SELECT product_id, order_date, arg_max(category, ingest_seq) AS category
  FROM history_orders WHERE product_id IS NOT NULL AND category IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
),
reported AS (
  SELECT any_value(m.sales) AS sales,
    arg_max(r.category, r.order_date) FILTER (r.order_date <= m.order_date) AS category_then,
    arg_max(r.category, r.order_date) AS category_now
  FROM latest_messages m LEFT JOIN recorded r USING (product_id) GROUP BY m.update_seq
)
SELECT category_then, category_now, count(*) AS orders, sum(sales) AS total_sales FROM reported GROUP BY ALL
