-- The 20 most frequent lower-cased body words (ties by word).
SELECT word, CAST(count(*) AS BIGINT) AS count_estimate
FROM (SELECT unnest(regexp_extract_all(lower(body_text), '[\pL\pN]+')) AS word FROM clean_articles)
GROUP BY word ORDER BY count_estimate DESC, word LIMIT 20
