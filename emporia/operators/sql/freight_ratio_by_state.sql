WITH s AS (SELECT o.order_id, c.customer_state FROM shop_orders o LEFT JOIN customers c USING (customer_id)),
g AS (SELECT s.customer_state, CAST(count(*) AS BIGINT) AS items, CAST(sum(CAST(round(i.price, 2) AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_price,
             CAST(sum(CAST(round(i.freight_value, 2) AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_freight
      FROM order_items i LEFT JOIN s USING (order_id) GROUP BY s.customer_state)
SELECT customer_state, items, total_price, total_freight, CAST(total_freight AS DOUBLE) / nullif(CAST(total_price AS DOUBLE), 0) AS freight_ratio FROM g
