WITH deliveries AS (
  SELECT batch_date, count(*) AS messages, count(*) FILTER (is_order) AS orders,
    coalesce(sum(sales) FILTER (is_order AND region IS NOT NULL), 0) AS total_sales
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_date, order_id ORDER BY update_seq) = 1 AS is_order FROM messages)
  GROUP BY batch_date
)
SELECT *, orders >= 100 AND total_sales > 0 AS passed,
  (sum(if(orders >= 100 AND total_sales > 0, orders, 0)) OVER (ORDER BY batch_date))::BIGINT AS accepted_so_far
FROM deliveries
