SELECT * FROM csv_records
