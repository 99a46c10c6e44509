-- Definitions in DuckDB SQL that the statements in the sql folders build on.
WITH
-- The CSV archives split into fields; fields is null for a line that isn't well-formed.
csv_lines AS (
  SELECT archive, file_name, line_no, line,
    CASE WHEN line <> '' AND regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN
      list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), ''))
    END AS fields
  FROM (SELECT 'orders' AS archive, * FROM order_csv_lines UNION ALL SELECT 'branches', * FROM branch_csv_lines)
),
csv_records AS (
  SELECT file_name, line_no, fields[1] AS order_id, fields[2] AS customer_id, fields[3] AS product_id,
    fields[4] AS region, fields[5] AS order_date, fields[6] AS quantity, fields[7] AS sales,
    fields[8] AS profit, fields[9] AS category, fields[10] AS sub_category
  FROM csv_lines WHERE archive = 'orders' AND line_no > 1 AND len(fields) = 10
),
branch_headers AS (
  SELECT file_name, list_transform(fields, lambda field: lower(trim(coalesce(field, ''), ' '))) AS names
  FROM csv_lines WHERE archive = 'branches' AND line_no = 1 AND fields IS NOT NULL
),
branch_records AS (
  SELECT file_name, line_no, names, fields
  FROM csv_lines JOIN branch_headers USING (file_name)
  WHERE archive = 'branches' AND line_no > 1 AND len(fields) = len(names)
),
number_syntax AS (SELECT ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS number, ' *[+-]?[0-9]+ *' AS whole),

-- Every raw row with its measures and date as parsed, null where they are unusable.
feed_rows AS (SELECT ingest_seq, nullif(COLUMNS(* EXCLUDE (ingest_seq)), '') FROM order_feed),
parsed_feed AS (
  SELECT ingest_seq, order_id, customer_id, product_id, region, category, sub_category,
    quantity AS raw_quantity, sales AS raw_sales, profit AS raw_profit, order_date AS raw_date,
    if(regexp_full_match(COLUMNS('^(quantity|sales|profit)$'), number)
        AND isfinite(try_cast(COLUMNS('^(quantity|sales|profit)$') AS DOUBLE)),
      try_cast(COLUMNS('^(quantity|sales|profit)$') AS DOUBLE), NULL),
    if(regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date >= '0001',
      try_cast(order_date AS DATE), NULL) AS order_date
  FROM feed_rows, number_syntax
),
parsed_rows AS (
  SELECT * REPLACE (
      if(isfinite(quantity), quantity, NULL) AS quantity,
      if(isfinite(sales), sales, NULL) AS sales,
      if(isfinite(profit), profit, NULL) AS profit,
      if(regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date >= '0001',
        try_cast(order_date AS DATE), NULL) AS order_date),
    order_date AS raw_date
  FROM (SELECT * FROM order_records UNION ALL BY NAME SELECT DISTINCT * FROM order_updates)
),

-- The same rows with defaults, revenue and segment. Only one of order_id and feed_order_id is used.
filled_rows AS (
  SELECT * REPLACE (coalesce(quantity, 1) AS quantity, coalesce(sales, 0) AS sales, coalesce(profit, 0) AS profit)
  FROM (
    SELECT false AS from_feed, * FROM parsed_rows
    UNION ALL BY NAME
    SELECT true AS from_feed, * RENAME (order_id AS feed_order_id) FROM parsed_feed
  )
),
clean_rows AS (
  SELECT *,
    try_cast(coalesce(
      round(try(try_cast(sales::VARCHAR AS DECIMAL(28, 8)) * try_cast(quantity::VARCHAR AS DECIMAL(28, 8))), 2)::VARCHAR,
      (sales * quantity)::VARCHAR) AS DECIMAL(18, 2)) AS revenue,
    try_cast(sales::VARCHAR AS DECIMAL(34, 2)) AS exact_sales,
    try_cast(profit::VARCHAR AS DECIMAL(34, 2)) AS exact_profit,
    CASE WHEN sales > 1000 THEN 'High Value' WHEN sales > 500 THEN 'Medium Value' ELSE 'Low Value' END AS customer_segment
  FROM filled_rows
),

-- One row per order or message.
history_orders AS (
  SELECT * FROM clean_rows WHERE NOT from_feed AND ingest_seq IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1
),
feed_orders AS (
  SELECT * REPLACE (feed_order_id AS order_id) FROM clean_rows WHERE from_feed
  QUALIFY row_number() OVER (PARTITION BY feed_order_id ORDER BY ingest_seq) = 1
),
messages AS (SELECT * FROM clean_rows WHERE update_seq IS NOT NULL),
earliest_messages AS (SELECT * FROM messages QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_seq) = 1),
latest_messages AS (SELECT * FROM messages QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_seq DESC) = 1),

-- Summaries of the order history that several statements share.
last_by_customer AS (
  SELECT customer_id, customer_segment FROM history_orders
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingest_seq DESC) = 1
),
last_by_product AS (
  SELECT product_id, category, sub_category FROM history_orders
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingest_seq DESC) = 1
),
purchases AS (
  SELECT DISTINCT customer_id, product_id FROM history_orders WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
),
shared_buyers AS (
  SELECT product_a, product_b, customers, a.buyers AS customers_a, b.buyers AS customers_b
  FROM (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS customers
    FROM purchases x JOIN purchases y ON x.customer_id = y.customer_id AND x.product_id < y.product_id
    GROUP BY ALL HAVING count(*) >= 10
  )
  JOIN (SELECT product_id, count(*) AS buyers FROM purchases GROUP BY ALL) a ON a.product_id = product_a
  JOIN (SELECT product_id, count(*) AS buyers FROM purchases GROUP BY ALL) b ON b.product_id = product_b
)
