SELECT geolocation_city, CAST(count(geolocation_city) AS BIGINT) AS number FROM geolocation GROUP BY geolocation_city
