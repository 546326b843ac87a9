SELECT 'customers' AS table_name, 'raw' AS stage, CAST(count(DISTINCT customer_city) AS BIGINT) AS distinct_cities FROM customers
UNION ALL SELECT 'customers', 'cleaned', count(DISTINCT lower(trim(customer_city))) FROM customers
UNION ALL SELECT 'geolocation', 'raw', count(DISTINCT geolocation_city) FROM geolocation
UNION ALL SELECT 'geolocation', 'folded', count(DISTINCT translate(lower(trim(geolocation_city)), 'áàảãạăắằẳẵặâấầẩẫậçéèẻẽẹêếềểễệíìỉĩịóòỏõọôốồổỗộơớờởỡợúùủũụưứừửữựýỳỷỹỵđ', 'aaaaaaaaaaaaaaaaaceeeeeeeeeeeiiiiiooooooooooooooooouuuuuuuuuuuyyyyyd')) FROM geolocation
UNION ALL SELECT 'geolocation', 'normalized', count(DISTINCT CASE WHEN regexp_matches(translate(lower(trim(geolocation_city)), 'áàảãạăắằẳẵặâấầẩẫậçéèẻẽẹêếềểễệíìỉĩịóòỏõọôốồổỗộơớờởỡợúùủũụưứừửữựýỳỷỹỵđ', 'aaaaaaaaaaaaaaaaaceeeeeeeeeeeiiiiiooooooooooooooooouuuuuuuuuuuyyyyyd'), '\P{L}') THEN trim(regexp_replace(translate(lower(trim(geolocation_city)), 'áàảãạăắằẳẵặâấầẩẫậçéèẻẽẹêếềểễệíìỉĩịóòỏõọôốồổỗộơớờởỡợúùủũụưứừửữựýỳỷỹỵđ', 'aaaaaaaaaaaaaaaaaceeeeeeeeeeeiiiiiooooooooooooooooouuuuuuuuuuuyyyyyd'), '[^a-z]+', ' ', 'g')) ELSE translate(lower(trim(geolocation_city)), 'áàảãạăắằẳẵặâấầẩẫậçéèẻẽẹêếềểễệíìỉĩịóòỏõọôốồổỗộơớờởỡợúùủũụưứừửữựýỳỷỹỵđ', 'aaaaaaaaaaaaaaaaaceeeeeeeeeeeiiiiiooooooooooooooooouuuuuuuuuuuyyyyyd') END) FROM geolocation
