SELECT region, customer_segment, count(*) AS orders, sum(quantity) AS units, avg(quantity) AS avg_basket_size
FROM history_orders GROUP BY ALL
