WITH timed AS (
  SELECT c.customer_state AS s, o.order_purchase_timestamp::DATE AS bought, o.order_delivered_customer_date::DATE AS delivered
  FROM shop_orders o LEFT JOIN customers c USING (customer_id)
  WHERE o.order_purchase_timestamp::DATE <= DATE '2018-10-17' AND coalesce(o.order_status, '') NOT IN ('canceled', 'unavailable')),
orders AS (
  SELECT s, coalesce(delivered <= DATE '2018-10-17', false) AS done,
         CASE WHEN delivered <= DATE '2018-10-17' THEN delivered - bought ELSE DATE '2018-10-17' - bought END AS days FROM timed),
counted AS (SELECT * FROM orders WHERE days >= 0),
steps AS (
  SELECT t.s, t.days, 1 - count(*) FILTER (o.done AND o.days = t.days) / count(*) AS stay
  FROM (SELECT DISTINCT s, days FROM counted) t JOIN counted o ON o.s IS NOT DISTINCT FROM t.s AND o.days >= t.days GROUP BY t.s, t.days),
undelivered AS (
  SELECT a.s, a.days, product(b.stay) AS share FROM steps a JOIN steps b ON a.s IS NOT DISTINCT FROM b.s AND b.days <= a.days GROUP BY a.s, a.days)
SELECT c.s AS customer_state, count(*) AS orders, count(*) FILTER (done) AS delivered, count(*) FILTER (NOT done) AS waiting,
       (SELECT min(u.days) FROM undelivered u WHERE u.s IS NOT DISTINCT FROM c.s AND share <= 0.5 + 1e-9) AS median_days,
       (SELECT min(u.days) FROM undelivered u WHERE u.s IS NOT DISTINCT FROM c.s AND share <= 0.1 + 1e-9) AS p90_days
FROM counted c GROUP BY c.s
