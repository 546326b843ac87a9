WITH j AS (
    SELECT p.cat AS product_category_name, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year, i.price, i.freight_value
    FROM order_items i
    LEFT JOIN (SELECT product_id,
                      CASE WHEN product_category_name IS NULL OR regexp_replace(product_category_name, '\s', '', 'g') = ''
                           THEN 'others' ELSE product_category_name END AS cat
               FROM products) p USING (product_id)
    LEFT JOIN shop_orders o USING (order_id)),
g AS (SELECT product_category_name, year, CAST(count(*) AS BIGINT) AS items,
             CAST(coalesce(sum(CAST(round(price, 2) AS DECIMAL(10,2))), 0) AS DECIMAL(20,2)) AS total_price,
             CAST(coalesce(sum(CAST(round(freight_value, 2) AS DECIMAL(10,2))), 0) AS DECIMAL(20,2)) AS total_freight
      FROM j GROUP BY product_category_name, year)
SELECT product_category_name, year, items, total_price, total_freight,
       CAST(total_freight AS DOUBLE) / nullif(CAST(total_price + total_freight AS DOUBLE), 0) AS freight_share
FROM g
