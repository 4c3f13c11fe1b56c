-- Rows breaking each rule of each raw input (terms for the lexicon).
SELECT 'companies' AS table_name, 'null_key' AS rule, CAST(count(*) FILTER (WHERE client_id IS NULL) AS BIGINT) AS violations FROM companies
UNION ALL SELECT 'companies', 'repeated_key', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
  FROM (SELECT client_id, count(*) AS n FROM companies WHERE client_id IS NOT NULL GROUP BY client_id)
UNION ALL SELECT 'companies', 'null_name', CAST(count(*) FILTER (WHERE client_name IS NULL) AS BIGINT) FROM companies
UNION ALL SELECT 'client_news', 'null_key', CAST(count(*) FILTER (WHERE client_id IS NULL OR article_id IS NULL) AS BIGINT) FROM client_news
UNION ALL SELECT 'client_news', 'repeated_row', CAST((SELECT count(*) FROM client_news) - (SELECT count(*) FROM (SELECT DISTINCT * FROM client_news)) AS BIGINT)
UNION ALL SELECT 'client_news', 'unknown_client', CAST(count(*) AS BIGINT) FROM client_news
  WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM companies WHERE client_id IS NOT NULL)
UNION ALL SELECT 'client_news', 'unknown_article', CAST(count(*) AS BIGINT) FROM client_news
  WHERE article_id IS NOT NULL AND article_id NOT IN (SELECT article_id FROM news_articles WHERE article_id IS NOT NULL)
UNION ALL SELECT 'news_articles', 'null_key', CAST(count(*) FILTER (WHERE article_id IS NULL) AS BIGINT) FROM news_articles
UNION ALL SELECT 'news_articles', 'repeated_key', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
  FROM (SELECT article_id, count(*) AS n FROM news_articles WHERE article_id IS NOT NULL GROUP BY article_id)
UNION ALL SELECT 'news_articles', 'bad_date', CAST(count(*) FILTER (WHERE end_date IS NOT NULL AND NOT coalesce(
    regexp_full_match(replace(end_date, '-', ''), '[0-9]{8}') AND try_strptime(replace(end_date, '-', ''), '%Y%m%d') IS NOT NULL, false)) AS BIGINT)
  FROM news_articles
UNION ALL SELECT 'news_articles', 'null_date', CAST(count(*) FILTER (WHERE end_date IS NULL) AS BIGINT) FROM news_articles
UNION ALL SELECT 'news_articles', 'no_source', CAST(count(*) FILTER (WHERE nullif(regexp_extract(url, '(?is)https?://.+?/'), '') IS NULL) AS BIGINT) FROM news_articles
UNION ALL SELECT 'news_articles', 'null_text', CAST(count(*) FILTER (WHERE title IS NULL OR body IS NULL) AS BIGINT) FROM news_articles
UNION ALL SELECT 'topic_lexicon', 'repeated_term', CAST(coalesce(sum(n - 1), 0) AS BIGINT)
  FROM (SELECT lower(term) AS t, count(*) AS n FROM lexicon_terms GROUP BY lower(term))
