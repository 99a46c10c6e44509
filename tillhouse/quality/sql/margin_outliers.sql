WITH margins AS (
  SELECT order_id, category, profit / sales AS margin,
    row_number() OVER (PARTITION BY category ORDER BY profit / sales) AS position, count(*) OVER (PARTITION BY category) AS n
  FROM (SELECT * FROM order_records QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1)
  WHERE isfinite(sales) AND sales > 0 AND isfinite(profit)
)
SELECT order_id, category, margin,
  max(margin) FILTER (position = ceil(n / 4)) OVER (PARTITION BY category) AS q1,
  max(margin) FILTER (position = ceil(3 * n / 4)) OVER (PARTITION BY category) AS q3
FROM margins QUALIFY margin < q1 - 3 * (q3 - q1) OR margin > q3 + 3 * (q3 - q1)
