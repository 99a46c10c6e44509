WITH RECURSIVE links AS (
  SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
  FROM shared_buyers WHERE 100 * customers >= 15 * (customers_a + customers_b - customers)
),
reachable(product_id, member) AS (
  SELECT product_id, product_id FROM purchases
  UNION SELECT product_id, there FROM reachable JOIN links ON here = member
)
SELECT product_id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY product_id
