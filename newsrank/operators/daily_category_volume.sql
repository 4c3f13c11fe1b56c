-- Distinct articles and pairs per article date and category of kept pairs.
SELECT article_date, category, CAST(count(DISTINCT article_id) AS BIGINT) AS articles, CAST(count(*) AS BIGINT) AS pairs
FROM pair_signals WHERE article_date IS NOT NULL GROUP BY ALL
