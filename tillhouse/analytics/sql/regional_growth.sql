WITH months AS (
  SELECT region, date_trunc('month', order_date)::DATE AS month, sum(exact_sales) AS sales
  FROM history_orders WHERE region IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
SELECT m.region, m.month, m.sales::DOUBLE AS total_sales,
  100 * (m.sales - p.sales)::DOUBLE / nullif(p.sales, 0)::DOUBLE AS growth_pct
FROM months m LEFT JOIN months p ON p.region = m.region AND p.month + INTERVAL 1 MONTH = m.month
