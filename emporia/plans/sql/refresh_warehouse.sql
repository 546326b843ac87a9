SELECT 'dim_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL SELECT 'dim_sellers', count(*) FROM sellers
UNION ALL SELECT 'dim_products', count(*) FROM products
UNION ALL SELECT 'dim_date', 1096
UNION ALL SELECT 'fact_orders', count(*) FROM shop_orders
UNION ALL SELECT 'fact_order_items', count(*) FROM order_items
UNION ALL SELECT 'fact_payments', count(*) FROM order_payments
