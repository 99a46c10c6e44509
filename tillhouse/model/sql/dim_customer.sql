SELECT * FROM last_by_customer
