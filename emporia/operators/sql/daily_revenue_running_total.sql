WITH pay AS (SELECT order_id, sum(CAST(round(payment_value, 2) AS DECIMAL(12,2))) AS revenue FROM order_payments GROUP BY order_id),
orev AS (SELECT o.*, CAST(coalesce(p.revenue, 0) AS DECIMAL(22,2)) AS revenue FROM shop_orders o LEFT JOIN pay p USING (order_id)),
d AS (SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, CAST(count(*) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
      FROM orev WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1)
SELECT purchase_date, orders, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(purchase_date) ORDER BY purchase_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(32,2)) AS running_revenue
FROM d
