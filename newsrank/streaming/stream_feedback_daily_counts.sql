-- Per client and UTC day: counts of each action and their sum.
SELECT client_id, CAST(event_time AS DATE) AS day,
  CAST(count(*) FILTER (WHERE action = 'open') AS BIGINT) AS opens,
  CAST(count(*) FILTER (WHERE action = 'save') AS BIGINT) AS saves,
  CAST(count(*) FILTER (WHERE action = 'share') AS BIGINT) AS shares,
  CAST(count(*) FILTER (WHERE action = 'dismiss') AS BIGINT) AS dismisses,
  CAST(count(*) AS BIGINT) AS events
FROM clean_feedback GROUP BY ALL
