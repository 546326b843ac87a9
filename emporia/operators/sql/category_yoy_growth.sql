WITH per AS (SELECT p.cat AS product_category_name, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
                    CAST(quarter(o.order_purchase_timestamp) AS INTEGER) AS quarter,
                    CAST(coalesce(sum(CAST(round(i.price, 2) AS DECIMAL(10,2))), 0) AS DECIMAL(20,2)) AS revenue
             FROM order_items i JOIN (SELECT product_id, CASE WHEN (product_category_name IS NULL OR regexp_replace(product_category_name, '\s', '', 'g') = '') THEN 'others' ELSE product_category_name END AS cat FROM products) p USING (product_id)
             JOIN shop_orders o USING (order_id) WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.product_category_name, a.year, a.quarter, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 END AS growth
FROM per a LEFT JOIN per b ON a.product_category_name = b.product_category_name AND a.quarter = b.quarter AND b.year = a.year - 1
