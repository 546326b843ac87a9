WITH d AS (SELECT r.review_score, (CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE)) AS delay
           FROM order_reviews r JOIN shop_orders o USING (order_id)),
b AS (SELECT CASE WHEN delay IS NULL THEN 'undelivered' WHEN delay < 0 THEN 'early' WHEN delay = 0 THEN 'on_time'
                  WHEN delay <= 7 THEN 'late_1_7' ELSE 'late_8_plus' END AS delay_bucket, review_score FROM d)
SELECT delay_bucket, CAST(count(*) AS BIGINT) AS reviews, avg(review_score) AS avg_score,
       count(*) FILTER (WHERE review_score <= 2) / nullif(count(review_score), 0) AS low_share
FROM b GROUP BY delay_bucket
