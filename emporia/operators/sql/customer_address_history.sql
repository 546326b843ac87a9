WITH o AS (SELECT c.*, order_id, order_purchase_timestamp AS t FROM shop_orders JOIN customers c USING (customer_id)
           WHERE order_purchase_timestamp IS NOT NULL AND trim(coalesce(customer_zip_code_prefix, '')) <> ''),
m AS (SELECT *, (lag(customer_zip_code_prefix) OVER w IS DISTINCT FROM customer_zip_code_prefix)::INT AS moved
      FROM o WINDOW w AS (PARTITION BY customer_unique_id ORDER BY t, order_id)),
v AS (SELECT *, sum(moved) OVER (PARTITION BY customer_unique_id ORDER BY t, order_id ROWS UNBOUNDED PRECEDING) AS version FROM m)
SELECT customer_unique_id, version::INT AS version, any_value(customer_zip_code_prefix) AS customer_zip_code_prefix,
       lower(trim(last(customer_city ORDER BY t, order_id))) AS customer_city, last(customer_state ORDER BY t, order_id) AS customer_state,
       min(t) AS valid_from, lead(min(t)) OVER (PARTITION BY customer_unique_id ORDER BY version) AS valid_to, count(*) AS orders
FROM v GROUP BY customer_unique_id, version
