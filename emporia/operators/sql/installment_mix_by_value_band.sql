WITH p AS (SELECT *, sum(coalesce(round(payment_value, 2)::DECIMAL(12,2), 0)) OVER (PARTITION BY order_id) AS v FROM order_payments),
c AS (SELECT CASE WHEN v < 50 THEN 'Low' WHEN v < 150 THEN 'Mid' ELSE 'High' END AS value_band, payment_installments,
             count(*) AS payments FROM p WHERE payment_type = 'credit_card' GROUP BY 1, 2)
SELECT *, payments / (sum(payments) OVER (PARTITION BY value_band))::DOUBLE AS band_share FROM c
