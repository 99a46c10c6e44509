WITH fields AS (
  SELECT unnest(['order_id', 'customer_id', 'product_id', 'region', 'order_date', 'quantity', 'sales', 'profit',
    'category', 'sub_category']) AS column_name
),
cells AS (
  SELECT column_name, cell, count(*) AS copies
  FROM feed_rows UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (ingest_seq)))) GROUP BY ALL
),
unreadable AS (
  SELECT count(raw_quantity) - count(quantity) AS quantity, count(raw_sales) - count(sales) AS sales,
    count(raw_profit) - count(profit) AS profit, count(raw_date) - count(order_date) AS order_date, count(*) AS row_count
  FROM parsed_feed
)
SELECT column_name, row_count, (row_count - coalesce(sum(copies), 0))::BIGINT AS missing,
  any_value(CASE column_name WHEN 'quantity' THEN quantity WHEN 'sales' THEN sales WHEN 'profit' THEN profit
    WHEN 'order_date' THEN order_date ELSE 0 END) AS invalid,
  count(cell) AS distinct_values, max(length(cell))::INTEGER AS max_length,
  first(cell ORDER BY copies DESC, cell) AS top_value, max(copies) AS top_count
FROM fields LEFT JOIN cells USING (column_name), unreadable
GROUP BY column_name, row_count
