SELECT * FROM customer_versions
