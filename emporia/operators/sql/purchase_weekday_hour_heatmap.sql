WITH pay AS (SELECT order_id, sum(CAST(round(payment_value, 2) AS DECIMAL(12,2))) AS revenue FROM order_payments GROUP BY order_id),
orev AS (SELECT o.*, CAST(coalesce(p.revenue, 0) AS DECIMAL(22,2)) AS revenue FROM shop_orders o LEFT JOIN pay p USING (order_id))
SELECT CAST(dayofweek(order_purchase_timestamp) + 1 AS INTEGER) AS weekday, CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
FROM orev WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
