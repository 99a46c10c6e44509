SELECT region, count(*) AS orders, coalesce(sum(revenue), 0) AS total_revenue,
  coalesce(sum(revenue), 0)::DOUBLE / count(*) AS revenue_per_order
FROM history_orders WHERE region IS NOT NULL GROUP BY region
