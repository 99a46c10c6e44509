SELECT grouping(region, category, year)::INTEGER AS level, region, category, year, count(*) AS orders,
  sum(sales) AS total_sales, avg(profit) AS avg_profit, count(DISTINCT customer_id) AS unique_customers
FROM (SELECT *, year(order_date)::INTEGER AS year FROM history_orders)
GROUP BY CUBE (region, category, year) HAVING count(*) > 0
