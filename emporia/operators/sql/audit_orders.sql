SELECT CAST(count(*) FILTER (WHERE (order_id IS NULL OR trim(order_id) = '')) AS BIGINT) AS invalid_order_id_count,
       CAST(count(*) FILTER (WHERE (customer_id IS NULL OR trim(customer_id) = '')) AS BIGINT) AS invalid_customer_id_count,
       CAST(count(*) FILTER (WHERE (order_status IS NULL OR trim(order_status) = '')) AS BIGINT) AS invalid_order_status_count,
       CAST(count(*) FILTER (WHERE order_status IS NOT NULL AND lower(rtrim(order_status)) NOT IN ('created','approved','shipped','delivered','canceled','invoiced','processing','unavailable')) AS BIGINT) AS unexpected_order_status_count,
       CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS BIGINT) AS null_order_purchase_timestamp_count,
       CAST(count(*) FILTER (WHERE coalesce(CAST(order_approved_at AS TIMESTAMP) < CAST(order_purchase_timestamp AS TIMESTAMP), false)) AS BIGINT) AS invalid_order_approved_at_count,
       CAST(count(*) FILTER (WHERE coalesce(CAST(order_delivered_carrier_date AS TIMESTAMP) < CAST(order_approved_at AS TIMESTAMP), false)) AS BIGINT) AS invalid_order_delivered_carrier_date_count,
       CAST(count(*) FILTER (WHERE coalesce(CAST(order_delivered_customer_date AS TIMESTAMP) < CAST(order_delivered_carrier_date AS TIMESTAMP), false)) AS BIGINT) AS invalid_order_delivered_customer_date_count,
       CAST(count(*) FILTER (WHERE coalesce(CAST(order_estimated_delivery_date AS TIMESTAMP) < CAST(order_purchase_timestamp AS TIMESTAMP), false)) AS BIGINT) AS invalid_order_estimated_delivery_date_count
FROM shop_orders
