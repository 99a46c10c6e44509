WITH RECURSIVE buyers AS (SELECT count(DISTINCT customer_id) AS n FROM purchases),
sets(products, last_product, holders) AS (
  SELECT [product_id], product_id, list(customer_id)
  FROM purchases, buyers GROUP BY product_id, n HAVING count(*) >= 10 AND 200 * count(*) >= n
  UNION ALL
  SELECT list_append(products, product_id), product_id, list(customer_id)
  FROM (SELECT products, last_product, unnest(holders) AS customer_id FROM sets) JOIN purchases USING (customer_id), buyers
  WHERE product_id > last_product
  GROUP BY products, product_id, n HAVING count(*) >= 10 AND 200 * count(*) >= n
)
SELECT products, len(products)::INTEGER AS size, len(holders) AS customers, len(holders) / n AS support
FROM sets, buyers WHERE len(products) > 1
