SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, CASE WHEN regexp_matches(translate(lower(trim(geolocation_city)), 'áàảãạăắằẳẵặâấầẩẫậçéèẻẽẹêếềểễệíìỉĩịóòỏõọôốồổỗộơớờởỡợúùủũụưứừửữựýỳỷỹỵđ', 'aaaaaaaaaaaaaaaaaceeeeeeeeeeeiiiiiooooooooooooooooouuuuuuuuuuuyyyyyd'), '\P{L}') THEN trim(regexp_replace(translate(lower(trim(geolocation_city)), 'áàảãạăắằẳẵặâấầẩẫậçéèẻẽẹêếềểễệíìỉĩịóòỏõọôốồổỗộơớờởỡợúùủũụưứừửữựýỳỷỹỵđ', 'aaaaaaaaaaaaaaaaaceeeeeeeeeeeiiiiiooooooooooooooooouuuuuuuuuuuyyyyyd'), '[^a-z]+', ' ', 'g')) ELSE translate(lower(trim(geolocation_city)), 'áàảãạăắằẳẵặâấầẩẫậçéèẻẽẹêếềểễệíìỉĩịóòỏõọôốồổỗộơớờởỡợúùủũụưứừửữựýỳỷỹỵđ', 'aaaaaaaaaaaaaaaaaceeeeeeeeeeeiiiiiooooooooooooooooouuuuuuuuuuuyyyyyd') END AS geolocation_city, geolocation_state FROM geolocation
