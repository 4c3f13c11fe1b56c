-- Article text lower-cased with every word wrapped in chr(1) ... chr(2).
SELECT article_id,
       regexp_replace(lower(title_text), '([\pL\pN_]+)', chr(1) || '\1' || chr(2), 'g') AS mtitle,
       regexp_replace(lower(body_text), '([\pL\pN_]+)', chr(1) || '\1' || chr(2), 'g') AS mbody
FROM clean_articles
