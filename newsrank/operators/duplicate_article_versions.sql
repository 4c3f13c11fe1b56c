-- Article ids in more than one row: rows, distinct versions, longest body.
SELECT article_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (url, start_date, end_date, title, body)) AS BIGINT) AS versions,
       CAST(max(length(body)) AS INTEGER) AS longest_body
FROM news_articles WHERE article_id IS NOT NULL GROUP BY article_id HAVING count(*) > 1
