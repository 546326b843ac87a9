SELECT order_id, CAST(CASE WHEN CAST(order_purchase_timestamp AS TIMESTAMP) BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00' THEN year(order_purchase_timestamp)*10000 + month(order_purchase_timestamp)*100 + day(order_purchase_timestamp) END AS INTEGER) AS purchase_date_key, CAST(CASE WHEN CAST(order_approved_at AS TIMESTAMP) BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00' THEN year(order_approved_at)*10000 + month(order_approved_at)*100 + day(order_approved_at) END AS INTEGER) AS approved_date_key, CAST(CASE WHEN CAST(order_delivered_carrier_date AS TIMESTAMP) BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00' THEN year(order_delivered_carrier_date)*10000 + month(order_delivered_carrier_date)*100 + day(order_delivered_carrier_date) END AS INTEGER) AS carrier_date_key, CAST(CASE WHEN CAST(order_delivered_customer_date AS TIMESTAMP) BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00' THEN year(order_delivered_customer_date)*10000 + month(order_delivered_customer_date)*100 + day(order_delivered_customer_date) END AS INTEGER) AS delivered_date_key, CAST(CASE WHEN CAST(order_estimated_delivery_date AS TIMESTAMP) BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00' THEN year(order_estimated_delivery_date)*10000 + month(order_estimated_delivery_date)*100 + day(order_estimated_delivery_date) END AS INTEGER) AS estimated_delivery_date_key FROM shop_orders
