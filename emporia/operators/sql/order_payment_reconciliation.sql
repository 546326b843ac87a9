WITH it AS (SELECT order_id, sum(coalesce(CAST(round(price, 2) AS DECIMAL(10,2)), 0) + coalesce(CAST(round(freight_value, 2) AS DECIMAL(10,2)), 0)) AS items_total FROM order_items GROUP BY order_id),
pt AS (SELECT order_id, sum(coalesce(CAST(round(payment_value, 2) AS DECIMAL(12,2)), 0)) AS paid_total FROM order_payments GROUP BY order_id),
j AS (SELECT coalesce(it.order_id, pt.order_id) AS order_id, CAST(coalesce(items_total, 0) AS DECIMAL(22,2)) AS items_total,
             CAST(coalesce(paid_total, 0) AS DECIMAL(22,2)) AS paid_total
      FROM it FULL OUTER JOIN pt ON it.order_id = pt.order_id)
SELECT order_id, items_total, paid_total, CAST(paid_total - items_total AS DECIMAL(23,2)) AS difference FROM j
WHERE abs(paid_total - items_total) > 0.01
