WITH judged AS (
  SELECT *, customer_id IS NULL
    OR coalesce(DATE '2026-04-01' - max(order_date) OVER (PARTITION BY customer_id) <= 365, true) AS stays
  FROM history_orders
),
raw AS (
  SELECT NOT EXISTS (FROM judged j WHERE NOT stays AND j.customer_id = r.customer_id)
    AND NOT EXISTS (FROM judged j WHERE NOT stays AND j.order_id IS NOT DISTINCT FROM r.order_id) AS stays
  FROM order_records r
)
SELECT 'retail_sales' AS table_name, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
  NULL::DOUBLE AS sales_after
FROM raw
UNION ALL SELECT unnest(['cleaned_sales', 'fact_sales']), count(*), count(*) FILTER (stays),
  coalesce(sum(sales) FILTER (stays), 0) FROM judged
UNION ALL SELECT 'dim_customer', count(DISTINCT [customer_id]), count(DISTINCT [customer_id]) FILTER (stays), NULL FROM judged
UNION ALL SELECT 'dim_product', count(DISTINCT [product_id]), count(DISTINCT [product_id]) FILTER (stays), NULL FROM judged
UNION ALL SELECT 'dim_region', count(DISTINCT [region]), count(DISTINCT [region]) FILTER (stays), NULL FROM judged
UNION ALL SELECT 'dim_date', count(DISTINCT [order_date]), count(DISTINCT [order_date]) FILTER (stays), NULL FROM judged
UNION ALL SELECT 'kpi_dashboard', count(DISTINCT region), count(DISTINCT region) FILTER (stays),
  coalesce(sum(sales) FILTER (stays AND region IS NOT NULL), 0) FROM judged
