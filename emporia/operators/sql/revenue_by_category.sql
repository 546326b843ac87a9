WITH ic AS (SELECT i.*, p.cat AS product_category_name FROM order_items i LEFT JOIN (SELECT product_id, CASE WHEN (product_category_name IS NULL OR regexp_replace(product_category_name, '\s', '', 'g') = '') THEN 'others' ELSE product_category_name END AS cat FROM products) p USING (product_id))
SELECT product_category_name, CAST(coalesce(sum(CAST(round(price, 2) AS DECIMAL(10,2))), 0) AS DECIMAL(20,2)) AS revenue, CAST(count(*) AS BIGINT) AS units,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM ic GROUP BY product_category_name
