WITH delivered AS (
    SELECT customer_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
           date_diff('day', CAST(order_delivered_customer_date AS DATE), order_estimated_delivery_date) AS early
    FROM shop_orders)
SELECT customer_state, purchase_month, CAST(count(*) AS BIGINT) AS delivered_orders,
       CAST(sum(early) AS DOUBLE) / count(*) AS avg_days_early,
       CAST(count(*) FILTER (WHERE early < 0) AS BIGINT) AS late_orders,
       CAST(-sum(early) FILTER (WHERE early < 0) AS DOUBLE) / nullif(count(*) FILTER (WHERE early < 0), 0) AS avg_days_late
FROM delivered LEFT JOIN customers USING (customer_id)
WHERE early IS NOT NULL
GROUP BY customer_state, purchase_month
