SELECT order_id, CAST((CAST(order_delivered_customer_date AS DATE) - CAST(order_estimated_delivery_date AS DATE)) AS INTEGER) AS delivery_delay_days, CAST((CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE)) AS INTEGER) AS actual_delivery_time_days FROM shop_orders
