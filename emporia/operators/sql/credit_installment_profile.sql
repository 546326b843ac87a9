SELECT payment_installments, CAST(count(*) AS BIGINT) AS payments, CAST(coalesce(sum(CAST(round(payment_value, 2) AS DECIMAL(12,2))), 0) AS DECIMAL(22,2)) AS total_value,
       avg(CAST(CAST(round(payment_value, 2) AS DECIMAL(12,2)) AS DOUBLE)) AS avg_value
FROM order_payments WHERE payment_type = 'credit_card' GROUP BY payment_installments
