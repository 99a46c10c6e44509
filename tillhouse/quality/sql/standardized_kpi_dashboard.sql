WITH spellings AS (
  SELECT region, first(region) OVER (PARTITION BY lower(trim(region, ' ')) ORDER BY count(*) DESC, region) AS standard
  FROM history_orders WHERE region IS NOT NULL GROUP BY region
)
SELECT standard AS region, sum(sales) AS total_sales, avg(profit) AS avg_profit,
  count(DISTINCT customer_id) AS unique_customers
FROM history_orders JOIN spellings USING (region) GROUP BY standard
