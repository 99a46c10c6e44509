WITH totals AS (
  SELECT count(*) AS orders, coalesce(sum(sales), 0) AS sales, count(DISTINCT region) AS regions,
    coalesce(sum(sales) FILTER (region IS NOT NULL), 0) AS regional_sales
  FROM feed_orders
),
stored(table_name, layer, row_count, total_sales) AS (
  SELECT 'retail_sales', 'bronze', count(*), NULL::DOUBLE FROM order_feed
  UNION ALL SELECT 'cleaned_sales', 'silver', orders, sales FROM totals
  UNION ALL SELECT 'dim_customer', 'gold', count(DISTINCT [customer_id]), NULL FROM feed_orders
  UNION ALL SELECT 'dim_product', 'gold', count(DISTINCT [product_id]), NULL FROM feed_orders
  UNION ALL SELECT 'dim_region', 'gold', count(DISTINCT [region]), NULL FROM feed_orders
  UNION ALL SELECT 'dim_date', 'gold', count(DISTINCT [order_date]), NULL FROM feed_orders
  UNION ALL SELECT 'fact_sales', 'gold', orders, sales FROM totals
  UNION ALL SELECT 'kpi_dashboard', 'gold', regions, regional_sales FROM totals
)
SELECT stored.* FROM stored, totals WHERE layer <> 'gold' OR (orders >= 1000 AND regional_sales > 0)
