SELECT CASE WHEN payment_sequential IS NULL THEN 'Invalid payment_sequential' END AS payment_sequential_issue,
       CASE WHEN (payment_type IS NULL OR trim(payment_type) = '') THEN 'Invalid payment_type' END AS payment_type_issue,
       CASE WHEN payment_installments IS NULL THEN 'Invalid payment_installments' END AS payment_installments_issue,
       CASE WHEN payment_value IS NULL OR payment_value < 0 THEN 'Invalid payment_value' END AS payment_value_issue,
       order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM order_payments WHERE (payment_sequential IS NULL OR (payment_type IS NULL OR trim(payment_type) = '') OR payment_installments IS NULL OR payment_value IS NULL OR payment_value < 0)
