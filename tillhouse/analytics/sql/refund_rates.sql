SELECT category, year(order_date)::INT AS year, count(*) AS orders, count(*) FILTER (sales < 0) AS refunds,
  sum(greatest(sales, 0)) AS gross_sales, sum(greatest(-sales, 0)) AS refunded_sales,
  refunded_sales / nullif(gross_sales, 0) AS refund_rate
FROM history_orders GROUP BY category, year
