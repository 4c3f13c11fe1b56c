-- Upserts per source and UTC hour of event time; changes arriving more than
-- two hours after their event time are left out; each update id once.
WITH u AS (
  SELECT * FROM article_updates QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY arrived_at) = 1
), k AS (
  SELECT article_id, event_time, nullif(regexp_extract(url, '(?is)https?://.+?/'), '') AS source FROM u
  WHERE lower(trim(op)) = 'upsert' AND arrived_at <= event_time + INTERVAL 2 HOUR
)
SELECT source, date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS updates, CAST(count(DISTINCT article_id) AS BIGINT) AS articles
FROM k WHERE source IS NOT NULL GROUP BY ALL
