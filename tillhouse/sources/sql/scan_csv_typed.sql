WITH converted AS (
  SELECT r.*,
    if(regexp_full_match(order_id, whole), try_cast(order_id AS BIGINT), NULL) AS id,
    if(regexp_full_match(COLUMNS('^(quantity|sales|profit)$'), number)
        AND isfinite(try_cast(COLUMNS('^(quantity|sales|profit)$') AS DOUBLE)),
      try_cast(COLUMNS('^(quantity|sales|profit)$') AS DOUBLE), NULL) AS 'typed_\1'
  FROM csv_records r, number_syntax
)
SELECT file_name, line_no, id AS order_id, customer_id, product_id, region, order_date,
  typed_quantity AS quantity, typed_sales AS sales, typed_profit AS profit, category, sub_category,
  CASE
    WHEN c.line_no IS NULL THEN 'malformed'
    WHEN (c.order_id IS NULL) <> (id IS NULL) OR (c.quantity IS NULL) <> (typed_quantity IS NULL)
      OR (c.sales IS NULL) <> (typed_sales IS NULL) OR (c.profit IS NULL) <> (typed_profit IS NULL) THEN 'bad_value'
    ELSE 'ok'
  END AS status
FROM order_csv_lines LEFT JOIN converted c USING (file_name, line_no)
WHERE line_no > 1
