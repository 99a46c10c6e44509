SELECT customer_id, arg_max(customer_segment, update_seq) AS customer_segment, count(*) AS orders,
  sum(sales) AS total_sales, max(order_date) AS last_order_date
FROM earliest_messages WHERE customer_id IS NOT NULL GROUP BY customer_id
