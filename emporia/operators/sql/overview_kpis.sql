WITH pay AS (SELECT order_id, sum(CAST(round(payment_value, 2) AS DECIMAL(12,2))) AS revenue FROM order_payments GROUP BY order_id),
orev AS (SELECT o.*, CAST(coalesce(p.revenue, 0) AS DECIMAL(22,2)) AS revenue FROM shop_orders o LEFT JOIN pay p USING (order_id))
SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(22,2)) AS total_revenue,
       (SELECT CAST(count(DISTINCT customer_unique_id) AS BIGINT) FROM customers WHERE customer_id IN (SELECT customer_id FROM shop_orders)) AS customers,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(revenue) AS DOUBLE) / nullif(count(*), 0) AS avg_order_value
FROM orev
