-- Client sessions: a new session when the gap to the previous event exceeds 30 minutes.
WITH o AS (
  SELECT *, lag(event_time) OVER (PARTITION BY client_id ORDER BY event_time, event_id) AS prev FROM clean_feedback
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY client_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM o
)
SELECT client_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT article_id) AS BIGINT) AS articles
FROM s GROUP BY client_id, sid
