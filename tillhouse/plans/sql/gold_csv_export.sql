SELECT (row_number() OVER (ORDER BY region))::INTEGER AS position, region,
  sum(sales) AS total_sales, avg(profit) AS avg_profit, count(DISTINCT customer_id) AS unique_customers
FROM history_orders WHERE region <> '' GROUP BY region
