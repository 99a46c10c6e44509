SELECT file_name, line_no,
  fields[list_position(names, 'order_id')] AS order_id,
  fields[list_position(names, 'customer_id')] AS customer_id,
  fields[list_position(names, 'product_id')] AS product_id,
  fields[list_position(names, 'region')] AS region,
  fields[list_position(names, 'order_date')] AS order_date,
  fields[list_position(names, 'quantity')] AS quantity,
  fields[list_position(names, 'sales')] AS sales,
  fields[list_position(names, 'profit')] AS profit,
  fields[list_position(names, 'category')] AS category,
  fields[list_position(names, 'sub_category')] AS sub_category
FROM branch_records
