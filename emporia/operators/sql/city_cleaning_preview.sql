SELECT original, regexp_replace(original, '[^A-Za-z0-9 ]', '', 'g') AS cleaned, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT translate(lower(trim(geolocation_city)), 'áàảãạăắằẳẵặâấầẩẫậçéèẻẽẹêếềểễệíìỉĩịóòỏõọôốồổỗộơớờởỡợúùủũụưứừửữựýỳỷỹỵđ', 'aaaaaaaaaaaaaaaaaceeeeeeeeeeeiiiiiooooooooooooooooouuuuuuuuuuuyyyyyd') AS original FROM geolocation) g
WHERE regexp_matches(original, '\P{L}')
GROUP BY original
