-- Every version of each article: its cleaned row, then each upsert, ended by the next change.
WITH known AS (
  SELECT DISTINCT ON (article_id, event_time) article_id, event_time, lower(trim(op)) AS kind, url, start_date, end_date, title, body
  FROM article_updates WHERE lower(trim(op)) IN ('upsert', 'delete')
  ORDER BY article_id, event_time, update_id DESC
), timeline AS (
  SELECT article_id, event_time AS valid_from, kind, url, start_date, end_date, title, body FROM known
  UNION ALL
  SELECT article_id, NULL, 'upsert', url, start_date, end_date, title, body FROM clean_articles
), spans AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY article_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM timeline
)
SELECT article_id, CAST(row_number() OVER (PARTITION BY article_id ORDER BY valid_from NULLS FIRST) AS INTEGER) AS version,
  valid_from, valid_to, url, start_date, end_date, title, body
FROM spans WHERE kind = 'upsert'
