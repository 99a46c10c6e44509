SELECT year(order_date)::INTEGER AS year, region, p.category,
  sum(sales) FILTER (quarter(order_date) = 1) AS q1, sum(sales) FILTER (quarter(order_date) = 2) AS q2,
  sum(sales) FILTER (quarter(order_date) = 3) AS q3, sum(sales) FILTER (quarter(order_date) = 4) AS q4,
  sum(sales) AS total_sales
FROM history_orders o JOIN last_by_product p ON o.product_id IS NOT DISTINCT FROM p.product_id
WHERE order_date IS NOT NULL GROUP BY ALL
