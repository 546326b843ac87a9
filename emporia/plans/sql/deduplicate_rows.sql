SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_rows, (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS removed_rows
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS distinct_rows, (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS removed_rows
UNION ALL
SELECT 'order_payments' AS table_name, (SELECT count(*) FROM order_payments) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS distinct_rows, (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS removed_rows
UNION ALL
SELECT 'order_reviews' AS table_name, (SELECT count(*) FROM order_reviews) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS distinct_rows, (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS removed_rows
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows, (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS removed_rows
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS distinct_rows, (SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS removed_rows
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows, (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS removed_rows
UNION ALL
SELECT 'geolocation' AS table_name, (SELECT count(*) FROM geolocation) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS distinct_rows, (SELECT count(*) FROM geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS removed_rows
