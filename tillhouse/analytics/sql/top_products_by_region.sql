WITH products AS (
  SELECT region, date_trunc('month', order_date)::DATE AS month, product_id, sum(exact_sales) AS sales
  FROM history_orders WHERE region IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
SELECT region, month, (row_number() OVER (PARTITION BY region, month ORDER BY sales DESC, product_id))::INTEGER AS position,
  product_id, sales::DOUBLE AS total_sales,
  sales::DOUBLE / nullif(sum(sales) OVER (PARTITION BY region, month), 0)::DOUBLE AS share
FROM products QUALIFY position <= 5
