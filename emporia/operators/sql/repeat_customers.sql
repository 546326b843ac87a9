WITH pay AS (SELECT order_id, sum(CAST(round(payment_value, 2) AS DECIMAL(12,2))) AS revenue FROM order_payments GROUP BY order_id),
orev AS (SELECT o.*, CAST(coalesce(p.revenue, 0) AS DECIMAL(22,2)) AS revenue FROM shop_orders o LEFT JOIN pay p USING (order_id))
SELECT c.customer_unique_id, CAST(count(*) AS BIGINT) AS orders, min(o.order_purchase_timestamp) AS first_purchase,
       max(o.order_purchase_timestamp) AS last_purchase, CAST(sum(o.revenue) AS DECIMAL(22,2)) AS revenue
FROM orev o JOIN customers c USING (customer_id) GROUP BY c.customer_unique_id HAVING count(*) >= 2
