SELECT 'retail_sales' AS table_name, count(*) AS row_count, coalesce(sum(sales) FILTER (isfinite(sales)), 0) AS total_sales
FROM order_records
UNION ALL SELECT 'silver_sales', count(*), coalesce(sum(sales), 0) FROM history_orders
UNION ALL SELECT 'fact_sales', count(*), coalesce(sum(sales), 0) FROM history_orders
UNION ALL SELECT 'kpi_dashboard', count(DISTINCT region), coalesce(sum(sales), 0) FROM history_orders WHERE region IS NOT NULL
