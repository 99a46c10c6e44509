WITH held AS (
  SELECT d.batch_date, region, customer_id, sales, profit
  FROM (SELECT DISTINCT batch_date FROM messages) d
  JOIN (SELECT * FROM history_orders UNION ALL SELECT * FROM messages) v ON coalesce(v.batch_date <= d.batch_date, true)
  QUALIFY row_number() OVER (PARTITION BY d.batch_date, order_id ORDER BY v.batch_date DESC NULLS LAST, update_seq DESC) = 1
)
SELECT batch_date, region, sum(sales) AS total_sales, avg(profit) AS avg_profit, count(DISTINCT customer_id) AS unique_customers
FROM held WHERE region IS NOT NULL GROUP BY ALL
