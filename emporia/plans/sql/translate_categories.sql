SELECT p.product_id, coalesce(t.product_category_name_english, p.cat) AS product_category_name
FROM (SELECT product_id, CASE WHEN (product_category_name IS NULL OR regexp_replace(product_category_name, '\s', '', 'g') = '') THEN 'others' ELSE product_category_name END AS cat FROM products) p
LEFT JOIN category_translation t ON t.product_category_name = p.cat
