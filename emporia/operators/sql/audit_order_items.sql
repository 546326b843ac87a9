SELECT CAST(0 AS BIGINT) AS invalid_shipping_limit_date,
       CAST(count(*) FILTER (WHERE price IS NULL OR price < 0) AS BIGINT) AS invalid_price,
       CAST(count(*) FILTER (WHERE freight_value IS NULL OR freight_value < 0) AS BIGINT) AS invalid_freight_value
FROM order_items
