SELECT product_id, CASE WHEN (product_category_name IS NULL OR regexp_replace(product_category_name, '\s', '', 'g') = '') THEN 'others' ELSE product_category_name END AS product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm FROM products
