WITH last_batch AS (
  SELECT * FROM messages WHERE batch_date = (SELECT max(batch_date) FROM messages)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_seq) = 1
),
loads(load_no, orders, total_sales) AS (
  SELECT 1, count(*), coalesce(sum(sales) FILTER (region IS NOT NULL), 0) FROM history_orders
  UNION ALL SELECT 2, count(*), coalesce(sum(sales) FILTER (region IS NOT NULL), 0) FROM last_batch
),
checked AS (SELECT *, orders >= 1000 AND total_sales > 0 AS passed FROM loads)
SELECT *,
  last_value(if(passed, orders, NULL) IGNORE NULLS) OVER (ORDER BY load_no) AS live_orders,
  last_value(if(passed, total_sales, NULL) IGNORE NULLS) OVER (ORDER BY load_no) AS live_sales
FROM checked
