SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (order_id IS NULL OR trim(order_id) = '')) AS BIGINT) AS missing_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (customer_id IS NULL OR trim(customer_id) = '')) AS BIGINT) AS missing_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (order_status IS NULL OR trim(order_status) = '')) AS BIGINT) AS missing_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS BIGINT) AS missing_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE order_approved_at IS NULL) AS BIGINT) AS missing_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS BIGINT) AS missing_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS BIGINT) AS missing_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS BIGINT) AS missing_count FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (order_id IS NULL OR trim(order_id) = '')) AS BIGINT) AS missing_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (order_item_id IS NULL OR order_item_id = 0)) AS BIGINT) AS missing_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (product_id IS NULL OR trim(product_id) = '')) AS BIGINT) AS missing_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (seller_id IS NULL OR trim(seller_id) = '')) AS BIGINT) AS missing_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE shipping_limit_date IS NULL) AS BIGINT) AS missing_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (price IS NULL OR price = 0)) AS BIGINT) AS missing_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (freight_value IS NULL OR freight_value = 0)) AS BIGINT) AS missing_count FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (order_id IS NULL OR trim(order_id) = '')) AS BIGINT) AS missing_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (payment_sequential IS NULL OR payment_sequential = 0)) AS BIGINT) AS missing_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (payment_type IS NULL OR trim(payment_type) = '')) AS BIGINT) AS missing_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (payment_installments IS NULL OR payment_installments = 0)) AS BIGINT) AS missing_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (payment_value IS NULL OR payment_value = 0)) AS BIGINT) AS missing_count FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (review_id IS NULL OR trim(review_id) = '')) AS BIGINT) AS missing_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (order_id IS NULL OR trim(order_id) = '')) AS BIGINT) AS missing_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (review_score IS NULL OR review_score = 0)) AS BIGINT) AS missing_count FROM order_reviews
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (customer_id IS NULL OR trim(customer_id) = '')) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (customer_unique_id IS NULL OR trim(customer_unique_id) = '')) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (customer_zip_code_prefix IS NULL OR trim(customer_zip_code_prefix) = '')) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (customer_city IS NULL OR trim(customer_city) = '')) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (customer_state IS NULL OR trim(customer_state) = '')) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (seller_id IS NULL OR trim(seller_id) = '')) AS BIGINT) AS missing_count FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (seller_zip_code_prefix IS NULL OR trim(seller_zip_code_prefix) = '')) AS BIGINT) AS missing_count FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (seller_city IS NULL OR trim(seller_city) = '')) AS BIGINT) AS missing_count FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (seller_state IS NULL OR trim(seller_state) = '')) AS BIGINT) AS missing_count FROM sellers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (product_id IS NULL OR trim(product_id) = '')) AS BIGINT) AS missing_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (product_category_name IS NULL OR trim(product_category_name) = '')) AS BIGINT) AS missing_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (product_name_lenght IS NULL OR product_name_lenght = 0)) AS BIGINT) AS missing_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (product_description_lenght IS NULL OR product_description_lenght = 0)) AS BIGINT) AS missing_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (product_photos_qty IS NULL OR product_photos_qty = 0)) AS BIGINT) AS missing_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (product_weight_g IS NULL OR product_weight_g = 0)) AS BIGINT) AS missing_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (product_length_cm IS NULL OR product_length_cm = 0)) AS BIGINT) AS missing_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (product_height_cm IS NULL OR product_height_cm = 0)) AS BIGINT) AS missing_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (product_width_cm IS NULL OR product_width_cm = 0)) AS BIGINT) AS missing_count FROM products
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (geolocation_zip_code_prefix IS NULL OR trim(geolocation_zip_code_prefix) = '')) AS BIGINT) AS missing_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (geolocation_lat IS NULL OR geolocation_lat = 0)) AS BIGINT) AS missing_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (geolocation_lng IS NULL OR geolocation_lng = 0)) AS BIGINT) AS missing_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (geolocation_city IS NULL OR trim(geolocation_city) = '')) AS BIGINT) AS missing_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE (geolocation_state IS NULL OR trim(geolocation_state) = '')) AS BIGINT) AS missing_count FROM geolocation
