SELECT region, sum(sales) AS total_sales, avg(profit) AS avg_profit, count(DISTINCT customer_id) AS unique_customers
FROM history_orders WHERE region IS NOT NULL GROUP BY region
