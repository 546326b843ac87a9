SELECT 'customers' AS table_name, customer_city AS city, CAST(count(*) AS BIGINT) AS row_count FROM customers WHERE customer_city <> lower(customer_city) GROUP BY customer_city
UNION ALL
SELECT 'geolocation', geolocation_city, count(*) FROM geolocation WHERE geolocation_city <> lower(geolocation_city) GROUP BY geolocation_city
