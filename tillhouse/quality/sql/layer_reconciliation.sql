SELECT 'bronze' AS line, count(*) AS row_count, coalesce(sum(sales) FILTER (isfinite(sales)), 0) AS total_sales FROM order_records
UNION ALL
SELECT 'duplicates', count(*), coalesce(sum(sales) FILTER (isfinite(sales)), 0)
FROM order_records ANTI JOIN history_orders USING (ingest_seq)
UNION ALL SELECT 'silver', count(*), coalesce(sum(sales), 0) FROM history_orders
UNION ALL SELECT 'no_region', count(*), coalesce(sum(sales), 0) FROM history_orders WHERE region IS NULL
UNION ALL SELECT 'dashboard', count(*), coalesce(sum(sales), 0) FROM history_orders WHERE region IS NOT NULL
