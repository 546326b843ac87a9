WITH r AS (SELECT order_id, sum(round(payment_value, 2)::DECIMAL(12,2)) AS v FROM order_payments GROUP BY 1),
p AS (SELECT customer_unique_id, max(order_purchase_timestamp::DATE) AS d, count(*) AS orders, coalesce(sum(v), 0)::DECIMAL(22,2) AS revenue
      FROM shop_orders JOIN customers USING (customer_id) LEFT JOIN r USING (order_id)
      WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
q AS (SELECT *, (max(d) OVER () - d)::INT AS recency_days, count(*) OVER () AS n FROM p)
SELECT customer_unique_id, recency_days, orders, revenue,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n)::INT AS monetary_score
FROM q
