SELECT 'customers' AS table_name, 'customer_id' AS key_column, CAST(customer_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS duplicate_count FROM customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS key_column, CAST(geolocation_zip_code_prefix AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS duplicate_count FROM geolocation GROUP BY geolocation_zip_code_prefix HAVING count(*) > 1
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS key_column, CAST(order_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS duplicate_count FROM order_items GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS key_column, CAST(order_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS duplicate_count FROM order_payments GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS key_column, CAST(review_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS duplicate_count FROM order_reviews GROUP BY review_id HAVING count(*) > 1
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS key_column, CAST(order_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS duplicate_count FROM shop_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS key_column, CAST(product_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS duplicate_count FROM products GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS key_column, CAST(seller_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS duplicate_count FROM sellers GROUP BY seller_id HAVING count(*) > 1
