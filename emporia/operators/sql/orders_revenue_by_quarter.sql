WITH pay AS (SELECT order_id, sum(CAST(round(payment_value, 2) AS DECIMAL(12,2))) AS revenue FROM order_payments GROUP BY order_id),
orev AS (SELECT o.*, CAST(coalesce(p.revenue, 0) AS DECIMAL(22,2)) AS revenue FROM shop_orders o LEFT JOIN pay p USING (order_id))
SELECT CAST(CASE WHEN CAST(order_purchase_timestamp AS TIMESTAMP) BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00' THEN year(order_purchase_timestamp) END AS INTEGER) AS year, CAST(CASE WHEN CAST(order_purchase_timestamp AS TIMESTAMP) BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00' THEN quarter(order_purchase_timestamp) END AS INTEGER) AS quarter,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
FROM orev GROUP BY 1, 2
