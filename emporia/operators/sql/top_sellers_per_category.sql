WITH per AS (SELECT p.cat AS product_category_name, i.seller_id, CAST(coalesce(sum(CAST(round(i.price, 2) AS DECIMAL(10,2))), 0) AS DECIMAL(20,2)) AS revenue,
                    CAST(count(*) AS BIGINT) AS items
             FROM order_items i JOIN (SELECT product_id, CASE WHEN (product_category_name IS NULL OR regexp_replace(product_category_name, '\s', '', 'g') = '') THEN 'others' ELSE product_category_name END AS cat FROM products) p USING (product_id)
             GROUP BY p.cat, i.seller_id),
r AS (SELECT *, row_number() OVER (PARTITION BY product_category_name ORDER BY revenue DESC, seller_id) AS rank FROM per)
SELECT product_category_name, CAST(rank AS INTEGER) AS rank, seller_id, revenue, items FROM r WHERE rank <= 3
