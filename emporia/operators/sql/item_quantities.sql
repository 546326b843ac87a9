SELECT order_id, product_id, seller_id, CAST(count(*) AS BIGINT) AS quantity FROM order_items GROUP BY order_id, product_id, seller_id
