WITH visits AS (
  SELECT DISTINCT region, order_date AS day, customer_id FROM history_orders WHERE region IS NOT NULL AND order_date IS NOT NULL
)
SELECT d.region, d.day, count(DISTINCT customer_id) FILTER (v.day = d.day) AS daily_customers,
  count(DISTINCT customer_id) AS active_30d
FROM (SELECT DISTINCT region, day FROM visits) d
JOIN visits v ON v.region = d.region AND v.day BETWEEN d.day - 29 AND d.day
GROUP BY ALL
