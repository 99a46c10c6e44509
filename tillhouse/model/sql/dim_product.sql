SELECT * FROM last_by_product
