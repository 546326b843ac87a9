WITH t AS (SELECT payment_type, count(DISTINCT order_id) AS orders, count(*) AS payments,
                  CAST(coalesce(sum(CAST(round(payment_value, 2) AS DECIMAL(12,2))), 0) AS DECIMAL(22,2)) AS value
           FROM order_payments GROUP BY payment_type)
SELECT payment_type, CAST(orders AS BIGINT) AS orders, CAST(payments AS BIGINT) AS payments, value,
       orders / sum(orders) OVER () AS order_share, payments / sum(payments) OVER () AS payment_share,
       CAST(value AS DOUBLE) / nullif(CAST(sum(value) OVER () AS DOUBLE), 0) AS value_share
FROM t
