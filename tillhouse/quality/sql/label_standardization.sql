WITH labels_used AS (
  SELECT column_name, raw_value, count(*) AS orders
  FROM (SELECT region, category, sub_category FROM history_orders)
  UNPIVOT (raw_value FOR column_name IN (region, category, sub_category)) GROUP BY ALL
)
SELECT *,
  first_value(raw_value) OVER (PARTITION BY column_name, lower(trim(raw_value, ' ')) ORDER BY orders DESC, raw_value)
    AS standard_value
FROM labels_used
