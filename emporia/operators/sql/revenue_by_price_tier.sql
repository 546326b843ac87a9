WITH t AS (SELECT CASE WHEN p IS NULL THEN NULL WHEN p < 50 THEN 'Low' WHEN p < 150 THEN 'Mid' ELSE 'High' END AS price_tier, p
           FROM (SELECT CAST(round(price, 2) AS DECIMAL(10,2)) AS p FROM order_items)),
g AS (SELECT price_tier, CAST(coalesce(sum(p), 0) AS DECIMAL(20,2)) AS revenue, CAST(count(*) AS BIGINT) AS units FROM t GROUP BY price_tier)
SELECT price_tier, revenue, units, CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS revenue_share FROM g
