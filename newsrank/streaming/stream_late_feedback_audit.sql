-- Per UTC event day: events, events logged over an hour late, worst delay in whole seconds.
SELECT CAST(event_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS BIGINT) AS late_events,
  CAST(floor(max(epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM clean_feedback GROUP BY ALL
