SELECT 'fact_orders' AS table_name, 'customer_key' AS column_name,
       CAST((SELECT count(*) FROM shop_orders WHERE customer_id NOT IN (SELECT customer_id FROM customers)) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS orphan_count
UNION ALL SELECT 'fact_orders', 'order_purchase_date_key', (SELECT count(*) FROM shop_orders WHERE CAST(CASE WHEN CAST(order_purchase_timestamp AS TIMESTAMP) BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00' THEN year(order_purchase_timestamp)*10000 + month(order_purchase_timestamp)*100 + day(order_purchase_timestamp) END AS INTEGER) IS NULL), 0
UNION ALL SELECT 'fact_orders', 'order_approved_date_key', (SELECT count(*) FROM shop_orders WHERE CAST(CASE WHEN CAST(order_approved_at AS TIMESTAMP) BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00' THEN year(order_approved_at)*10000 + month(order_approved_at)*100 + day(order_approved_at) END AS INTEGER) IS NULL), 0
UNION ALL SELECT 'fact_orders', 'order_carrier_date_key', (SELECT count(*) FROM shop_orders WHERE CAST(CASE WHEN CAST(order_delivered_carrier_date AS TIMESTAMP) BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00' THEN year(order_delivered_carrier_date)*10000 + month(order_delivered_carrier_date)*100 + day(order_delivered_carrier_date) END AS INTEGER) IS NULL), 0
UNION ALL SELECT 'fact_orders', 'order_delivered_date_key', (SELECT count(*) FROM shop_orders WHERE CAST(CASE WHEN CAST(order_delivered_customer_date AS TIMESTAMP) BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00' THEN year(order_delivered_customer_date)*10000 + month(order_delivered_customer_date)*100 + day(order_delivered_customer_date) END AS INTEGER) IS NULL), 0
UNION ALL SELECT 'fact_orders', 'order_estimated_delivery_date_key', (SELECT count(*) FROM shop_orders WHERE CAST(CASE WHEN CAST(order_estimated_delivery_date AS TIMESTAMP) BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00' THEN year(order_estimated_delivery_date)*10000 + month(order_estimated_delivery_date)*100 + day(order_estimated_delivery_date) END AS INTEGER) IS NULL), 0
UNION ALL SELECT 'fact_order_items', 'product_key', (SELECT count(*) FROM order_items WHERE product_id NOT IN (SELECT product_id FROM products)), 0
UNION ALL SELECT 'fact_order_items', 'seller_key', (SELECT count(*) FROM order_items WHERE seller_id NOT IN (SELECT seller_id FROM sellers)), 0
UNION ALL SELECT 'fact_order_items', 'shipping_limit_date_key', (SELECT count(*) FROM order_items WHERE CAST(CASE WHEN CAST(shipping_limit_date AS TIMESTAMP) BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00' THEN year(shipping_limit_date)*10000 + month(shipping_limit_date)*100 + day(shipping_limit_date) END AS INTEGER) IS NULL), 0
