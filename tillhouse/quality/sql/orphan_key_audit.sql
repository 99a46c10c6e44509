WITH keyed AS (
  SELECT is_update, order_id, sales, unnest(['customer_id', 'product_id', 'region', 'order_date']) AS key_column,
    unnest([customer_id, product_id, region, order_date::VARCHAR]) AS key_value
  FROM (SELECT false AS is_update, * FROM history_orders UNION ALL SELECT true, * FROM latest_messages)
)
SELECT order_id, key_column, key_value, sales FROM keyed
QUALIFY bool_and(is_update) OVER (PARTITION BY key_column, key_value)
