WITH c AS (SELECT lower(trim(cu.customer_city)) AS customer_city FROM shop_orders o JOIN customers cu USING (customer_id)),
g AS (SELECT customer_city, CAST(count(*) AS BIGINT) AS approx_orders FROM c GROUP BY customer_city)
SELECT customer_city, approx_orders FROM g ORDER BY approx_orders DESC, customer_city ASC NULLS LAST LIMIT 10
