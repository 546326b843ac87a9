SELECT customer_id, customer_unique_id, customer_zip_code_prefix, lower(trim(customer_city)) AS customer_city, customer_state FROM customers
