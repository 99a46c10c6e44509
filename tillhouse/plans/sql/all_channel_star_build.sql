WITH headers AS (
  SELECT archive, file_name, list_transform(fields, lambda field: lower(trim(coalesce(field, ''), ' '))) AS names
  FROM csv_lines WHERE line_no = 1 AND fields IS NOT NULL
),
csv_orders AS (
  SELECT if(archive = 'orders', 'order_csv_lines', 'branch_csv_lines') AS channel,
    fields[list_position(names, 'region')] AS region, fields[list_position(names, 'customer_id')] AS customer_id,
    fields[list_position(names, 'sales')] AS sales, fields[list_position(names, 'profit')] AS profit
  FROM csv_lines JOIN headers USING (archive, file_name) WHERE line_no > 1 AND len(fields) = len(names)
  QUALIFY row_number() OVER (PARTITION BY archive, fields[list_position(names, 'order_id')] ORDER BY file_name, line_no) = 1
),
all_orders AS (
  SELECT 'order_records' AS channel, nullif(region, '') AS region, nullif(customer_id, '') AS customer_id, sales, profit
  FROM history_orders
  UNION ALL SELECT 'order_feed', region, customer_id, sales, profit FROM feed_orders
  UNION ALL
  SELECT channel, region, customer_id,
    if(regexp_full_match(sales, number) AND isfinite(try_cast(sales AS DOUBLE)), try_cast(sales AS DOUBLE), 0),
    if(regexp_full_match(profit, number) AND isfinite(try_cast(profit AS DOUBLE)), try_cast(profit AS DOUBLE), 0)
  FROM csv_orders, number_syntax
)
SELECT channel, region, count(*) AS orders, sum(sales) AS total_sales, avg(profit) AS avg_profit,
  count(DISTINCT customer_id) AS unique_customers
FROM all_orders
WHERE region IS NOT NULL AND (SELECT count(*) >= 1000 AND sum(sales) FILTER (region IS NOT NULL) > 0 FROM all_orders)
GROUP BY GROUPING SETS ((channel, region), (region))
