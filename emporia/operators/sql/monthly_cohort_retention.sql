WITH a AS (SELECT DISTINCT c.customer_unique_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
           FROM shop_orders o JOIN customers c USING (customer_id) WHERE o.order_purchase_timestamp IS NOT NULL),
co AS (SELECT customer_unique_id, min(month) AS cohort_month FROM a GROUP BY customer_unique_id),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY cohort_month)
SELECT co.cohort_month, CAST(date_diff('month', co.cohort_month, a.month) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_persons, CAST(any_value(sz.cohort_size) AS BIGINT) AS cohort_size
FROM a JOIN co USING (customer_unique_id) JOIN sz USING (cohort_month) GROUP BY 1, 2
