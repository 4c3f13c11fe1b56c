-- Distinct non-null links whose client and article exist (exact ids).
SELECT DISTINCT client_id, article_id FROM client_news
WHERE client_id IS NOT NULL AND article_id IS NOT NULL
  AND client_id IN (SELECT client_id FROM companies WHERE client_id IS NOT NULL)
  AND article_id IN (SELECT article_id FROM news_articles WHERE article_id IS NOT NULL)
