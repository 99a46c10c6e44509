WITH facts AS (
  SELECT 'dim_customer' AS dimension, [customer_id] AS member, [customer_segment] AS attributes, sales FROM history_orders
  UNION ALL SELECT 'dim_product', [product_id], [category, sub_category], sales FROM history_orders
),
tuples AS (SELECT DISTINCT dimension, member, attributes FROM facts),
joined AS (SELECT dimension, sales FROM facts JOIN tuples USING (dimension, member)),
members AS (SELECT dimension, member, count(*) AS n FROM tuples GROUP BY ALL)
SELECT d.dimension,
  (SELECT count(*) FROM tuples WHERE dimension = d.dimension) AS dim_rows,
  (SELECT count(*) FROM members WHERE dimension = d.dimension) AS dim_keys,
  (SELECT count(*) FROM members WHERE dimension = d.dimension AND n > 1) AS repeated_keys,
  (SELECT count(*) FROM history_orders) AS fact_rows,
  (SELECT coalesce(sum(sales), 0) FROM history_orders) AS fact_sales,
  (SELECT count(*) FROM joined WHERE dimension = d.dimension) AS joined_rows,
  (SELECT coalesce(sum(sales), 0) FROM joined WHERE dimension = d.dimension) AS joined_sales
FROM (VALUES ('dim_customer'), ('dim_product')) d(dimension)
