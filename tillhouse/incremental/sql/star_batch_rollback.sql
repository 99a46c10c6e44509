WITH versions AS (SELECT * FROM history_orders UNION ALL SELECT * FROM messages),
held AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC NULLS LAST, update_seq DESC) = 1
),
never_received AS (
  SELECT * FROM versions WHERE batch_date IS DISTINCT FROM DATE '2026-04-10'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC NULLS LAST, update_seq DESC) = 1
),
judged AS (
  SELECT *, batch_date = DATE '2026-04-10' AS withdrawn,
    EXISTS (FROM never_received n WHERE n.order_id IS NOT DISTINCT FROM held.order_id) AS remains
  FROM held
),
before AS (
  SELECT region, count(*) FILTER (withdrawn AND remains) AS restored,
    count(*) FILTER (withdrawn AND NOT remains) AS removed, sum(sales) AS sales_before
  FROM judged GROUP BY region
),
after AS (
  SELECT region, count(*) AS orders, sum(sales) AS total_sales, count(DISTINCT customer_id) AS unique_customers
  FROM never_received GROUP BY region
)
SELECT region, coalesce(restored, 0) AS restored, coalesce(removed, 0) AS removed, coalesce(orders, 0) AS orders,
  coalesce(sales_before, 0) AS sales_before, coalesce(total_sales, 0) AS total_sales,
  coalesce(unique_customers, 0) AS unique_customers
FROM before FULL JOIN after USING (region) WHERE region IS NOT NULL
