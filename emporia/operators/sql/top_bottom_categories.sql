WITH ic AS (SELECT i.*, p.cat AS product_category_name FROM order_items i LEFT JOIN (SELECT product_id, CASE WHEN (product_category_name IS NULL OR regexp_replace(product_category_name, '\s', '', 'g') = '') THEN 'others' ELSE product_category_name END AS cat FROM products) p USING (product_id)),
per AS (SELECT product_category_name, CAST(count(*) AS BIGINT) AS item_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
        FROM ic WHERE product_category_name IS NOT NULL GROUP BY product_category_name),
r AS (SELECT *, row_number() OVER (ORDER BY item_rows DESC, product_category_name) AS top_rank,
                row_number() OVER (ORDER BY item_rows ASC, product_category_name) AS bottom_rank FROM per)
SELECT 'top' AS ranking, CAST(top_rank AS INTEGER) AS rank, product_category_name, item_rows, orders FROM r WHERE top_rank <= 10
UNION ALL
SELECT 'bottom', CAST(bottom_rank AS INTEGER), product_category_name, item_rows, orders FROM r WHERE bottom_rank <= 10
