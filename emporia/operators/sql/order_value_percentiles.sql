WITH pay AS (SELECT order_id, sum(CAST(round(payment_value, 2) AS DECIMAL(12,2))) AS revenue FROM order_payments GROUP BY order_id),
orev AS (SELECT o.*, CAST(coalesce(p.revenue, 0) AS DECIMAL(22,2)) AS revenue FROM shop_orders o LEFT JOIN pay p USING (order_id)),
r AS (SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year, revenue,
             row_number() OVER (PARTITION BY year(order_purchase_timestamp) ORDER BY revenue) AS rn,
             count(*) OVER (PARTITION BY year(order_purchase_timestamp)) AS n
      FROM orev WHERE order_purchase_timestamp IS NOT NULL)
SELECT year, CAST(max(n) AS BIGINT) AS orders,
       min(revenue) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
       min(revenue) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90,
       min(revenue) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99
FROM r GROUP BY year
