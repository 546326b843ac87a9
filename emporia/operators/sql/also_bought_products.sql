WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
t AS (SELECT x.product_id, y.product_id AS other, count(*) AS n FROM b x JOIN b y USING (order_id)
      WHERE x.product_id <> y.product_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, other) AS rank FROM t)
SELECT product_id, rank::INT AS rank, other AS also_bought_product_id, n AS orders_together, n / o::DOUBLE AS order_share
FROM r JOIN (SELECT product_id, count(*) AS o FROM b GROUP BY 1) USING (product_id) WHERE rank <= 5
