WITH totals AS (
  SELECT count(*) AS orders, coalesce(sum(sales) FILTER (region IS NOT NULL), 0) AS sales FROM feed_orders
)
SELECT 'min_rows' AS check_name, orders::DOUBLE AS observed, 1000::DOUBLE AS threshold, orders >= 1000 AS passed FROM totals
UNION ALL SELECT 'positive_total', sales, 0, sales > 0 FROM totals
