SELECT CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, CAST(count(*) AS BIGINT) AS payments,
       CAST(coalesce(sum(CAST(round(p.payment_value, 2) AS DECIMAL(12,2))), 0) AS DECIMAL(22,2)) AS revenue
FROM order_payments p JOIN shop_orders o USING (order_id) WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1
