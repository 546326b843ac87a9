WITH c AS (SELECT DISTINCT i.order_id, CASE WHEN p.product_id IS NULL THEN NULL
             WHEN regexp_replace(coalesce(product_category_name, ''), '\s', '', 'g') = '' THEN 'others'
             ELSE product_category_name END AS product_category_name
           FROM order_items i LEFT JOIN products p USING (product_id))
SELECT product_category_name, count(*) AS reviews, avg(review_score) AS avg_score,
       count(*) FILTER (review_score <= 2) / nullif(count(review_score), 0)::DOUBLE AS low_share
FROM order_reviews JOIN c USING (order_id) GROUP BY 1
