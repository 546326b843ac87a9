SELECT CAST(count(*) FILTER (WHERE (product_category_name IS NULL OR regexp_replace(product_category_name, '\s', '', 'g') = '')) AS BIGINT) AS blank_category_count FROM products
