WITH csv_orders AS (
  SELECT file_name, line_no, customer_id, product_id, region, category,
    if(regexp_full_match(sales, number) AND isfinite(try_cast(sales AS DOUBLE)), try_cast(sales AS DOUBLE), 0) AS amount
  FROM csv_records, number_syntax
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name, line_no) = 1
),
wide AS (
  SELECT region, amount, (dense_rank() OVER (ORDER BY region NULLS LAST))::INTEGER AS region_id,
    first_value(amount) OVER (PARTITION BY customer_id ORDER BY file_name DESC, line_no DESC) AS last_amount,
    first_value(category) OVER (PARTITION BY product_id ORDER BY file_name DESC, line_no DESC) AS category
  FROM csv_orders
)
SELECT region_id,
  CASE WHEN last_amount > 1000 THEN 'High Value' WHEN last_amount > 500 THEN 'Medium Value' ELSE 'Low Value' END
    AS customer_segment,
  category, region, count(*) AS orders, sum(amount) AS total_sales
FROM wide WHERE (SELECT count(*) >= 1000 AND sum(amount) > 0 FROM csv_orders)
GROUP BY ALL
