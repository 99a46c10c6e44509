WITH days AS (
  SELECT region, order_date AS day, sum(sales) AS sales
  FROM history_orders WHERE region IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
),
calendar AS (SELECT region, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM days GROUP BY region),
filled AS (SELECT region, day, coalesce(sales, 0) AS total_sales FROM calendar LEFT JOIN days USING (region, day))
SELECT f.*,
  sum(f.total_sales) OVER (PARTITION BY f.region ORDER BY f.day ROWS 6 PRECEDING) / 7 AS avg_7d,
  sum(f.total_sales) OVER (PARTITION BY f.region, year(f.day) ORDER BY f.day) AS ytd_sales,
  p.total_sales AS sales_year_ago
FROM filled f LEFT JOIN filled p ON p.region = f.region AND p.day = f.day - 364
