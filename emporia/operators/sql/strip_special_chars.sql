SELECT DISTINCT geolocation_city AS city, regexp_replace(geolocation_city, '[^A-Za-z0-9 ]', '', 'g') AS stripped FROM geolocation
