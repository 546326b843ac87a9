SELECT DISTINCT translate(lower(trim(geolocation_city)), 'áàảãạăắằẳẵặâấầẩẫậçéèẻẽẹêếềểễệíìỉĩịóòỏõọôốồổỗộơớờởỡợúùủũụưứừửữựýỳỷỹỵđ', 'aaaaaaaaaaaaaaaaaceeeeeeeeeeeiiiiiooooooooooooooooouuuuuuuuuuuyyyyyd') AS city FROM geolocation WHERE regexp_matches(translate(lower(trim(geolocation_city)), 'áàảãạăắằẳẵặâấầẩẫậçéèẻẽẹêếềểễệíìỉĩịóòỏõọôốồổỗộơớờởỡợúùủũụưứừửữựýỳỷỹỵđ', 'aaaaaaaaaaaaaaaaaceeeeeeeeeeeiiiiiooooooooooooooooouuuuuuuuuuuyyyyyd'), '[^A-Za-z ]')
