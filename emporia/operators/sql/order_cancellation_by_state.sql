WITH per AS (
    SELECT c.customer_state,
           CAST(CASE WHEN CAST(o.order_purchase_timestamp AS TIMESTAMP) BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00'
                     THEN year(o.order_purchase_timestamp) END AS INTEGER) AS year,
           CAST(CASE WHEN CAST(o.order_purchase_timestamp AS TIMESTAMP) BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00'
                     THEN quarter(o.order_purchase_timestamp) END AS INTEGER) AS quarter,
           coalesce(lower(rtrim(o.order_status)) IN ('canceled', 'unavailable'), false) AS lost
    FROM shop_orders o LEFT JOIN customers c USING (customer_id))
SELECT customer_state, year, quarter, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE lost) AS BIGINT) AS canceled_orders,
       count(*) FILTER (WHERE lost) / count(*) AS cancel_share
FROM per GROUP BY customer_state, year, quarter
