-- Articles after the change feed: base articles deduplicated like
-- clean_articles; per article the latest change (event time, then update id)
-- wins; a winning delete removes the article.
WITH base AS (
  SELECT * FROM news_articles WHERE article_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY url ASC NULLS FIRST, start_date ASC NULLS FIRST,
          end_date ASC NULLS FIRST, title ASC NULLS FIRST, body ASC NULLS FIRST) = 1
), changes AS (
  SELECT *, lower(trim(op)) AS nop FROM article_updates
  WHERE lower(trim(op)) IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY arrived_at) = 1
), winners AS (
  SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY event_time DESC, update_id DESC) = 1
)
SELECT article_id, url, start_date, end_date, title, body, CAST(NULL AS TIMESTAMPTZ) AS version_time
FROM base WHERE article_id NOT IN (SELECT article_id FROM winners)
UNION ALL
SELECT article_id, url, start_date, end_date, title, body, event_time FROM winners WHERE nop = 'upsert'
