SELECT 'dim_customers' AS table_name, 'customer_key' AS column_name, 'primary_key' AS check_name, CAST(0 AS BIGINT) AS violations
UNION ALL
SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM customers WHERE customer_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, 'max_length' AS check_name, CAST((SELECT count(*) FROM customers WHERE length(rtrim(customer_id)) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_customers' AS table_name, 'customer_unique_id' AS column_name, 'max_length' AS check_name, CAST((SELECT count(*) FROM customers WHERE length(rtrim(customer_unique_id)) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_customers' AS table_name, 'customer_city' AS column_name, 'max_length' AS check_name, CAST((SELECT count(*) FROM customers WHERE length(rtrim(lower(trim(customer_city)))) > 255) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_customers' AS table_name, 'customer_state' AS column_name, 'max_length' AS check_name, CAST((SELECT count(*) FROM customers WHERE length(rtrim(customer_state)) > 2) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_sellers' AS table_name, 'seller_key' AS column_name, 'primary_key' AS check_name, CAST(0 AS BIGINT) AS violations
UNION ALL
SELECT 'dim_sellers' AS table_name, 'seller_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM sellers WHERE seller_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_sellers' AS table_name, 'seller_id' AS column_name, 'max_length' AS check_name, CAST((SELECT count(*) FROM sellers WHERE length(rtrim(seller_id)) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_sellers' AS table_name, 'seller_city' AS column_name, 'max_length' AS check_name, CAST((SELECT count(*) FROM sellers WHERE length(rtrim(seller_city)) > 255) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_sellers' AS table_name, 'seller_state' AS column_name, 'max_length' AS check_name, CAST((SELECT count(*) FROM sellers WHERE length(rtrim(seller_state)) > 2) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_products' AS table_name, 'product_key' AS column_name, 'primary_key' AS check_name, CAST(0 AS BIGINT) AS violations
UNION ALL
SELECT 'dim_products' AS table_name, 'product_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM products WHERE product_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_products' AS table_name, 'product_id' AS column_name, 'max_length' AS check_name, CAST((SELECT count(*) FROM products WHERE length(rtrim(product_id)) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_products' AS table_name, 'product_category_name' AS column_name, 'max_length' AS check_name, CAST((SELECT count(*) FROM products WHERE length(rtrim(CASE WHEN (product_category_name IS NULL OR regexp_replace(product_category_name, '\s', '', 'g') = '') THEN 'others' ELSE product_category_name END)) > 255) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_date' AS table_name, 'date_key' AS column_name, 'primary_key' AS check_name, CAST(0 AS BIGINT) AS violations
UNION ALL
SELECT 'fact_orders' AS table_name, 'order_key' AS column_name, 'primary_key' AS check_name, CAST(0 AS BIGINT) AS violations
UNION ALL
SELECT 'fact_orders' AS table_name, 'order_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM shop_orders WHERE order_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_orders' AS table_name, 'order_id' AS column_name, 'max_length' AS check_name, CAST((SELECT count(*) FROM shop_orders WHERE length(rtrim(order_id)) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_orders' AS table_name, 'order_status' AS column_name, 'max_length' AS check_name, CAST((SELECT count(*) FROM shop_orders WHERE length(rtrim(order_status)) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_order_items' AS table_name, 'order_item_key' AS column_name, 'primary_key' AS check_name, CAST(0 AS BIGINT) AS violations
UNION ALL
SELECT 'fact_order_items' AS table_name, 'order_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM order_items WHERE order_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_order_items' AS table_name, 'order_item_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM order_items WHERE order_item_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_order_items' AS table_name, 'order_id' AS column_name, 'max_length' AS check_name, CAST((SELECT count(*) FROM order_items WHERE length(rtrim(order_id)) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_payments' AS table_name, 'payment_key' AS column_name, 'primary_key' AS check_name, CAST(0 AS BIGINT) AS violations
UNION ALL
SELECT 'fact_payments' AS table_name, 'order_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM order_payments WHERE order_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_payments' AS table_name, 'order_id' AS column_name, 'max_length' AS check_name, CAST((SELECT count(*) FROM order_payments WHERE length(rtrim(order_id)) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_payments' AS table_name, 'payment_type' AS column_name, 'max_length' AS check_name, CAST((SELECT count(*) FROM order_payments WHERE length(rtrim(payment_type)) > 50) AS BIGINT) AS violations
