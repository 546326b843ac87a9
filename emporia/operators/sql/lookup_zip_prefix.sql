SELECT * FROM geolocation WHERE TRY_CAST(trim(geolocation_zip_code_prefix) AS BIGINT) = 3170
