SELECT order_id, count(*) AS copies, min(ingest_seq) AS kept_seq,
  count(DISTINCT (customer_id, product_id, region, order_date, quantity, sales, profit, category, sub_category)) AS versions,
  concat_ws(',',
    if(count(DISTINCT [category]) > 1, 'category', NULL),
    if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
    if(count(DISTINCT [order_date]) > 1, 'order_date', NULL),
    if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
    if(count(DISTINCT [profit]) > 1, 'profit', NULL),
    if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
    if(count(DISTINCT [region]) > 1, 'region', NULL),
    if(count(DISTINCT [sales]) > 1, 'sales', NULL),
    if(count(DISTINCT [sub_category]) > 1, 'sub_category', NULL)) AS differing_fields,
  coalesce(sum(sales) FILTER (isfinite(sales) AND copy_no > 1), 0) AS dropped_sales
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) AS copy_no FROM order_records)
GROUP BY order_id HAVING count(*) > 1
