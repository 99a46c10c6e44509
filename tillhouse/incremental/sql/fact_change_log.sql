SELECT n.order_id, if(o.ingest_seq IS NULL, 'insert', 'update') AS change,
  if(o.ingest_seq IS NULL, NULL, concat_ws(',',
    if(n.customer_id IS DISTINCT FROM o.customer_id, 'customer_id', NULL),
    if(n.order_date IS DISTINCT FROM o.order_date, 'order_date', NULL),
    if(n.product_id IS DISTINCT FROM o.product_id, 'product_id', NULL),
    if(n.profit <> o.profit, 'profit', NULL),
    if(n.quantity <> o.quantity, 'quantity', NULL),
    if(n.region IS DISTINCT FROM o.region, 'region', NULL),
    if(n.sales <> o.sales, 'sales', NULL))) AS changed_fields,
  o.sales AS old_sales, n.sales AS new_sales
FROM latest_messages n LEFT JOIN history_orders o ON n.order_id IS NOT DISTINCT FROM o.order_id
WHERE changed_fields IS DISTINCT FROM ''
