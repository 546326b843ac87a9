SELECT order_id,
       coalesce(CAST(order_approved_at AS TIMESTAMP) < CAST(order_purchase_timestamp AS TIMESTAMP), false) AS approved_before_purchase,
       coalesce(CAST(order_delivered_carrier_date AS TIMESTAMP) < CAST(order_approved_at AS TIMESTAMP), false) AS carrier_before_approval,
       coalesce(CAST(order_delivered_customer_date AS TIMESTAMP) < CAST(order_delivered_carrier_date AS TIMESTAMP), false) AS delivered_before_carrier,
       coalesce(CAST(order_estimated_delivery_date AS TIMESTAMP) < CAST(order_purchase_timestamp AS TIMESTAMP), false) AS estimate_before_purchase
FROM shop_orders
