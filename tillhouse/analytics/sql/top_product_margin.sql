WITH products AS (
  SELECT product_id, sum(exact_sales)::DOUBLE AS total_sales, sum(exact_profit)::DOUBLE AS total_profit,
    (100 * sum(exact_profit))::DOUBLE / (100 * sum(exact_sales))::DOUBLE AS margin
  FROM history_orders WHERE product_id IS NOT NULL GROUP BY product_id HAVING sum(exact_sales) <> 0
)
SELECT (row_number() OVER (ORDER BY margin DESC, product_id))::INTEGER AS position, * FROM products QUALIFY position <= 10
