WITH ranked AS (
  SELECT product_id, profit, row_number() OVER by_profit AS position,
    sum(profit) OVER by_profit AS cumulative, sum(greatest(profit, 0)) OVER () AS pool
  FROM (SELECT product_id, sum(exact_profit) AS profit FROM history_orders WHERE product_id IS NOT NULL GROUP BY ALL)
  WINDOW by_profit AS (ORDER BY profit DESC, product_id)
)
SELECT product_id, profit::DOUBLE AS total_profit, position,
  if(profit > 0, cumulative::DOUBLE / pool::DOUBLE, NULL) AS cumulative_share,
  CASE
    WHEN profit > 0 AND 100 * (cumulative - profit) < 80 * pool THEN 'A'
    WHEN profit > 0 AND 100 * (cumulative - profit) < 95 * pool THEN 'B'
    ELSE 'C'
  END AS abc_class
FROM ranked
