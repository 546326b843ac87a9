WITH d AS (SELECT c.customer_state, (CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE)) AS delay,
              (CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_purchase_timestamp AS DATE)) AS delivery_days
       FROM shop_orders o LEFT JOIN customers c USING (customer_id))
SELECT customer_state, CAST(count(*) AS BIGINT) AS delivered_orders, avg(delivery_days) AS avg_delivery_days, avg(delay) AS avg_delay_days,
       count(*) FILTER (WHERE delay > 0) / nullif(count(delay), 0) AS late_share
FROM d WHERE delivery_days IS NOT NULL GROUP BY customer_state
