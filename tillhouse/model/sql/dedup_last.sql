SELECT *, count(*) OVER (PARTITION BY order_id) AS versions
FROM order_records
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq DESC) = 1
