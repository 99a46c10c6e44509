WITH latest AS (SELECT max(order_date) AS as_of FROM history_orders),
customers AS (
  SELECT count(*) AS orders, max(order_date) AS last_order FROM history_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
),
months AS (
  SELECT sum(exact_sales) FILTER (date_diff('month', order_date, as_of) = 0) AS this_month,
    sum(exact_sales) FILTER (date_diff('month', order_date, as_of) = 1) AS month_before
  FROM history_orders, latest
),
margins AS (
  SELECT sum(exact_profit)::DOUBLE / nullif(sum(exact_sales), 0)::DOUBLE AS margin
  FROM history_orders WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT
  (SELECT coalesce(sum(exact_sales), 0)::DOUBLE FROM history_orders) AS total_sales,
  (SELECT 100 * avg((orders > 1)::INTEGER) FROM customers) AS repeat_customer_pct,
  (SELECT avg(quantity) FROM history_orders) AS avg_basket_size,
  (SELECT 100 * (this_month - month_before)::DOUBLE / nullif(month_before, 0)::DOUBLE FROM months) AS growth_pct,
  (SELECT max(margin) FROM margins) AS top_product_margin,
  (SELECT 100 * avg((as_of - last_order > 90)::INTEGER) FROM customers, latest) AS churn_risk_pct
