SELECT CAST(CASE WHEN CAST(o.order_purchase_timestamp AS TIMESTAMP) BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00' THEN year(o.order_purchase_timestamp) END AS INTEGER) AS year, CAST(CASE WHEN CAST(o.order_purchase_timestamp AS TIMESTAMP) BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00' THEN quarter(o.order_purchase_timestamp) END AS INTEGER) AS quarter,
       CAST(sum(CAST(round(i.price, 2) AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_price, CAST(sum(CAST(round(i.freight_value, 2) AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_freight
FROM order_items i LEFT JOIN shop_orders o USING (order_id) GROUP BY 1, 2
