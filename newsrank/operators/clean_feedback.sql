-- One row per event (earliest received copy), action trimmed and lower-cased,
-- unknown actions and null articles dropped.
SELECT event_id, client_id, article_id, lower(trim(action)) AS action, event_time, received_at, channel
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
      FROM client_feedback WHERE event_id IS NOT NULL)
WHERE rn = 1 AND lower(trim(action)) IN ('open', 'save', 'share', 'dismiss') AND article_id IS NOT NULL
