-- Top five opened articles of every 24-hour window starting on a whole hour.
WITH w AS (
  SELECT date_trunc('hour', event_time) - to_hours(k) AS window_start, article_id
  FROM clean_feedback, range(24) AS r(k) WHERE action = 'open'
), c AS (SELECT window_start, article_id, CAST(count(*) AS BIGINT) AS opens FROM w GROUP BY ALL)
SELECT window_start, CAST(rank AS INTEGER) AS rank, article_id, opens FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY opens DESC, article_id) AS rank FROM c
) WHERE rank <= 5
