WITH g AS (SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM geolocation GROUP BY 1),
s AS (SELECT s.seller_id, s.seller_state, g.lat AS s_lat, g.lng AS s_lng FROM sellers s JOIN g ON g.z = s.seller_zip_code_prefix),
c AS (SELECT o.order_id, c.customer_state, g.lat AS c_lat, g.lng AS c_lng FROM shop_orders o JOIN customers c USING (customer_id) JOIN g ON g.z = c.customer_zip_code_prefix),
j AS (SELECT s.seller_state, c.customer_state,
             2 * 6371.0 * asin(sqrt(pow(sin((radians(c_lat) - radians(s_lat)) / 2), 2) + cos(radians(s_lat)) * cos(radians(c_lat)) * pow(sin((radians(c_lng) - radians(s_lng)) / 2), 2))) AS d
      FROM order_items i JOIN s USING (seller_id) JOIN c USING (order_id))
SELECT seller_state, customer_state, CAST(count(*) AS BIGINT) AS items, avg(d) AS avg_distance_km FROM j GROUP BY 1, 2
