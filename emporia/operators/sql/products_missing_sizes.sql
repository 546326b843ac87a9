SELECT * FROM products WHERE product_length_cm IS NULL OR product_height_cm IS NULL OR product_width_cm IS NULL
