SELECT *, customers * (SELECT count(DISTINCT customer_id) FROM purchases) / (customers_a * customers_b) AS lift
FROM shared_buyers
