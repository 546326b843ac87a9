SELECT 'order_items' AS table_name, order_id, order_item_id AS position, freight_value AS value FROM order_items WHERE freight_value = 0
UNION ALL
SELECT 'order_payments', order_id, payment_sequential, payment_value FROM order_payments WHERE payment_value = 0
