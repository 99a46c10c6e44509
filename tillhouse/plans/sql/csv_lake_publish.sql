WITH parsed AS (
  SELECT region, customer_id,
    if(regexp_full_match(COLUMNS('^(quantity|sales|profit)$'), number)
        AND isfinite(try_cast(COLUMNS('^(quantity|sales|profit)$') AS DOUBLE)),
      try_cast(COLUMNS('^(quantity|sales|profit)$') AS DOUBLE), NULL),
    if(regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date >= '0001',
      try_cast(order_date AS DATE), NULL) AS day
  FROM csv_records, number_syntax
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name, line_no) = 1
),
csv_orders AS (
  SELECT * REPLACE (coalesce(quantity, 1) AS quantity, coalesce(sales, 0) AS sales, coalesce(profit, 0) AS profit) FROM parsed
)
SELECT region, (row_number() OVER (ORDER BY region))::INTEGER AS position, sum(sales) AS total_sales,
  avg(profit) AS avg_profit, count(DISTINCT customer_id) AS unique_customers, count(*) AS orders,
  coalesce(sum(try_cast(
    round(try(try_cast(sales::VARCHAR AS DECIMAL(28, 8)) * try_cast(quantity::VARCHAR AS DECIMAL(28, 8))), 2)::VARCHAR
    AS DECIMAL(18, 2))), 0) AS total_revenue,
  max(day) AS last_order_date
FROM csv_orders
WHERE region IS NOT NULL AND (SELECT count(*) >= 1000 AND sum(sales) FILTER (region IS NOT NULL) > 0 FROM csv_orders)
GROUP BY region
