SELECT product_category_name, product_category_name_english FROM category_translation
