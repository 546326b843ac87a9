SELECT (SELECT CAST(count(*) AS BIGINT) FROM order_items) AS units,
       (SELECT CAST(sum(CAST(round(price, 2) AS DECIMAL(10,2))) AS DECIMAL(20,2)) FROM order_items) AS total_price,
       (SELECT CAST(count(DISTINCT product_id) AS BIGINT) FROM products WHERE product_id IN (SELECT product_id FROM order_items)) AS products,
       (SELECT CAST(count(DISTINCT CASE WHEN (product_category_name IS NULL OR regexp_replace(product_category_name, '\s', '', 'g') = '') THEN 'others' ELSE product_category_name END) AS BIGINT) FROM products WHERE product_id IN (SELECT product_id FROM order_items)) AS categories,
       (SELECT CAST(count(DISTINCT seller_id) AS BIGINT) FROM sellers WHERE seller_id IN (SELECT seller_id FROM order_items)) AS sellers
