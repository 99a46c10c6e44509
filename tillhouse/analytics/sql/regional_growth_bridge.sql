WITH months AS (
  SELECT region, customer_id, date_trunc('month', order_date)::DATE AS month, sum(sales) AS sales
  FROM history_orders WHERE region IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
),
this_month AS (SELECT *, month = min(month) OVER (PARTITION BY region, customer_id) AS is_first FROM months),
last_month AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM months),
compared AS (
  SELECT coalesce(now.region, earlier.region) AS region, coalesce(now.month, earlier.month) AS month, is_first,
    coalesce(now.customer_id, earlier.customer_id) IS NOT NULL AS is_known, now.sales, earlier.sales AS earlier_sales
  FROM this_month now FULL JOIN last_month earlier
    ON now.region = earlier.region AND now.month = earlier.month
    AND now.customer_id IS NOT DISTINCT FROM earlier.customer_id
)
SELECT region, month, coalesce(sum(sales), 0) AS total_sales,
  sum(if(is_known AND is_first, sales, 0)) AS new_sales,
  sum(if(is_known AND NOT is_first AND earlier_sales IS NULL, sales, 0)) AS returning_sales,
  sum(if(is_known, coalesce(sales - earlier_sales, 0), 0)) AS retained_change,
  sum(if(is_known AND sales IS NULL, earlier_sales, 0)) AS lost_sales,
  sum(if(is_known, 0, coalesce(sales, 0) - coalesce(earlier_sales, 0))) AS anonymous_change
FROM compared WHERE month <= (SELECT max(month) FROM months) GROUP BY ALL
