WITH so AS (SELECT DISTINCT seller_id, order_id FROM order_items),
base AS (SELECT seller_id, CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
                CAST(coalesce(sum(CAST(round(price, 2) AS DECIMAL(10,2))), 0) AS DECIMAL(20,2)) AS revenue, CAST(coalesce(sum(CAST(round(freight_value, 2) AS DECIMAL(10,2))), 0) AS DECIMAL(20,2)) AS freight
         FROM order_items GROUP BY seller_id),
late AS (SELECT so.seller_id, count(*) AS late_orders FROM so JOIN shop_orders o USING (order_id)
         WHERE CAST(o.order_delivered_customer_date AS DATE) > o.order_estimated_delivery_date GROUP BY so.seller_id),
sc AS (SELECT so.seller_id, avg(r.review_score) AS avg_review_score FROM so JOIN order_reviews r USING (order_id) GROUP BY so.seller_id)
SELECT b.seller_id, b.items, b.orders, b.revenue, b.freight, CAST(coalesce(l.late_orders, 0) AS BIGINT) AS late_orders, sc.avg_review_score
FROM base b LEFT JOIN late l USING (seller_id) LEFT JOIN sc USING (seller_id)
