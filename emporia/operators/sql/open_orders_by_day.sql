WITH counted AS (
  SELECT c.customer_state, o.order_purchase_timestamp::DATE AS bought, o.order_delivered_carrier_date::DATE AS handed_over,
         o.order_delivered_customer_date::DATE AS delivered, o.order_estimated_delivery_date AS promised
  FROM shop_orders o LEFT JOIN customers c USING (customer_id)
  WHERE o.order_purchase_timestamp IS NOT NULL AND coalesce(o.order_status, '') NOT IN ('canceled', 'unavailable')),
days AS (SELECT unnest(generate_series(DATE '2016-01-01', DATE '2018-12-31', INTERVAL 1 DAY))::DATE AS date_value)
SELECT d.date_value, s.customer_state, count(c.bought) AS open_orders, count(*) FILTER (c.handed_over <= d.date_value) AS in_transit,
       count(*) FILTER (c.promised < d.date_value) AS overdue
FROM days d CROSS JOIN (SELECT DISTINCT customer_state FROM counted) s
LEFT JOIN counted c ON c.customer_state IS NOT DISTINCT FROM s.customer_state AND c.bought <= d.date_value
  AND (c.delivered IS NULL OR c.delivered > d.date_value)
GROUP BY d.date_value, s.customer_state
