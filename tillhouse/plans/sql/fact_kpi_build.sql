SELECT region, sum(sales) AS total_sales, avg(profit) AS avg_profit, count(DISTINCT customer_id) AS unique_customers
FROM feed_orders
WHERE region IS NOT NULL
  AND (SELECT count(*) >= 1000 AND sum(sales) FILTER (region IS NOT NULL) > 0 FROM feed_orders)
GROUP BY region
