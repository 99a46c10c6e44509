WITH audited AS (SELECT * FROM parsed_feed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1),
replaced(ingest_seq, column_name, raw_value, replacement) AS (
  SELECT ingest_seq, 'quantity', raw_quantity, 1::DOUBLE FROM audited WHERE quantity IS NULL
  UNION ALL SELECT ingest_seq, 'sales', raw_sales, 0 FROM audited WHERE sales IS NULL
  UNION ALL SELECT ingest_seq, 'profit', raw_profit, 0 FROM audited WHERE profit IS NULL
  UNION ALL SELECT ingest_seq, 'order_date', raw_date, NULL FROM audited WHERE order_date IS NULL
)
SELECT ingest_seq, column_name, raw_value, if(raw_value IS NULL, 'missing', 'invalid') AS reason, replacement FROM replaced
