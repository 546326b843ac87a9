SELECT geolocation_zip_code_prefix, CAST(count(*) AS BIGINT) AS rows, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
       CAST(count(DISTINCT CASE WHEN regexp_matches(translate(lower(trim(geolocation_city)), 'áàảãạăắằẳẵặâấầẩẫậçéèẻẽẹêếềểễệíìỉĩịóòỏõọôốồổỗộơớờởỡợúùủũụưứừửữựýỳỷỹỵđ', 'aaaaaaaaaaaaaaaaaceeeeeeeeeeeiiiiiooooooooooooooooouuuuuuuuuuuyyyyyd'), '\P{L}')
            THEN trim(regexp_replace(translate(lower(trim(geolocation_city)), 'áàảãạăắằẳẵặâấầẩẫậçéèẻẽẹêếềểễệíìỉĩịóòỏõọôốồổỗộơớờởỡợúùủũụưứừửữựýỳỷỹỵđ', 'aaaaaaaaaaaaaaaaaceeeeeeeeeeeiiiiiooooooooooooooooouuuuuuuuuuuyyyyyd'), '[^a-z]+', ' ', 'g'))
            ELSE translate(lower(trim(geolocation_city)), 'áàảãạăắằẳẵặâấầẩẫậçéèẻẽẹêếềểễệíìỉĩịóòỏõọôốồổỗộơớờởỡợúùủũụưứừửữựýỳỷỹỵđ', 'aaaaaaaaaaaaaaaaaceeeeeeeeeeeiiiiiooooooooooooooooouuuuuuuuuuuyyyyyd') END) AS BIGINT) AS cities
FROM geolocation GROUP BY geolocation_zip_code_prefix
