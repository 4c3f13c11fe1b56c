-- Distinct raw links that cannot become pairs, with the first reason.
SELECT client_id, article_id, reason FROM (
  SELECT client_id, article_id,
    CASE WHEN client_id IS NULL OR article_id IS NULL THEN 'null_key'
         WHEN client_id NOT IN (SELECT client_id FROM companies WHERE client_id IS NOT NULL) THEN 'unknown_client'
         WHEN article_id NOT IN (SELECT article_id FROM news_articles WHERE article_id IS NOT NULL) THEN 'unknown_article'
    END AS reason
  FROM (SELECT DISTINCT client_id, article_id FROM client_news)
) WHERE reason IS NOT NULL
