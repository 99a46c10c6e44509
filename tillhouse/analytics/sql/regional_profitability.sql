SELECT region, sum(exact_sales)::DOUBLE AS total_sales, sum(exact_profit)::DOUBLE AS total_profit,
  total_profit / nullif(total_sales, 0) AS margin,
  total_profit / nullif(sum(sum(exact_profit)) OVER (), 0)::DOUBLE AS profit_share,
  count(*) FILTER (profit < 0) AS loss_orders
FROM history_orders WHERE region IS NOT NULL GROUP BY region
