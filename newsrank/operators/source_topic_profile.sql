-- Distinct linked articles per source and dominant topic.
SELECT a.source, t.topic, CAST(count(DISTINCT l.article_id) AS BIGINT) AS articles
FROM clean_links l JOIN clean_articles a USING (article_id) JOIN article_dominant_topic t USING (article_id)
WHERE a.source IS NOT NULL GROUP BY ALL
