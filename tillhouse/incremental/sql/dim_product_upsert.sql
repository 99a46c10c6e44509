WITH sequenced AS (
  SELECT *, row_number() OVER (ORDER BY ingest_seq NULLS LAST, update_seq) AS place
  FROM (SELECT * FROM history_orders UNION ALL SELECT * FROM messages)
),
products AS (
  SELECT product_id, count(ingest_seq) = 0 AS is_new, min(place) AS first_place,
    last(category ORDER BY place) AS category, last(sub_category ORDER BY place) AS sub_category
  FROM (SELECT * FROM sequenced QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY place) = 1)
  WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, row_number() OVER (ORDER BY if(is_new, first_place, 0), product_id) AS product_key,
  category, sub_category, is_new
FROM products
