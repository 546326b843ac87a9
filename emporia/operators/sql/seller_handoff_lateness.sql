WITH j AS (
    SELECT i.seller_id, coalesce(o.order_delivered_carrier_date > i.shipping_limit_date, false) AS late
    FROM order_items i LEFT JOIN shop_orders o USING (order_id))
SELECT seller_id, CAST(count(*) AS BIGINT) AS items, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_handoffs,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM j GROUP BY seller_id
