WITH d AS (
    SELECT o.order_id, c.customer_state,
           coalesce(CAST(o.order_delivered_customer_date AS DATE) > o.order_estimated_delivery_date, false) AS late
    FROM shop_orders o LEFT JOIN customers c USING (customer_id)
    WHERE o.order_delivered_customer_date IS NOT NULL),
r AS (SELECT DISTINCT i.order_id, s.seller_state FROM order_items i LEFT JOIN sellers s USING (seller_id))
SELECT r.seller_state, d.customer_state, CAST(count(*) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE d.late) AS BIGINT) AS late_orders,
       count(*) FILTER (WHERE d.late) / count(*) AS late_share
FROM r JOIN d USING (order_id) GROUP BY r.seller_state, d.customer_state
