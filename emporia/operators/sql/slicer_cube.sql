WITH paid AS (
  SELECT order_id, sum(CAST(round(payment_value, 2) AS DECIMAL(12,2))) AS revenue FROM order_payments GROUP BY order_id),
facts AS (
  SELECT o.order_id, year(o.order_purchase_timestamp) AS y, c.customer_state AS s, o.order_status AS st, coalesce(p.revenue, 0) AS revenue,
         c.customer_unique_id AS person
  FROM shop_orders o LEFT JOIN paid p USING (order_id) LEFT JOIN customers c USING (customer_id)),
categories AS (
  SELECT DISTINCT i.order_id, CASE WHEN trim(coalesce(p.product_category_name, '')) = '' THEN 'others' ELSE p.product_category_name END AS category
  FROM order_items i JOIN products p USING (product_id)),
figures AS (
  SELECT y, NULL AS category, s, st, grouping(y) AS gy, grouping(s) AS gs, grouping(st) AS gst, sum(revenue) AS revenue,
         count(DISTINCT person) AS customers, count(*) AS orders
  FROM facts GROUP BY CUBE (y, s, st)
  UNION ALL
  SELECT y, category, s, st, grouping(y), grouping(s), grouping(st), sum(revenue), count(DISTINCT person), count(*)
  FROM facts JOIN categories USING (order_id) GROUP BY category, CUBE (y, s, st))
SELECT y AS purchase_year, category AS product_category, s AS customer_state, st AS order_status, CAST(revenue AS DECIMAL(22,2)) AS total_revenue,
       customers, orders, CAST(revenue AS DOUBLE) / orders AS avg_order_value
FROM figures WHERE (gy = 1 OR y IS NOT NULL) AND (gs = 1 OR s IS NOT NULL) AND (gst = 1 OR st IS NOT NULL)
