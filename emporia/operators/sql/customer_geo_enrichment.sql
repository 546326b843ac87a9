WITH g AS (SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM geolocation GROUP BY 1)
SELECT c.customer_id, c.customer_zip_code_prefix, g.lat, g.lng FROM customers c LEFT JOIN g ON g.z = c.customer_zip_code_prefix
