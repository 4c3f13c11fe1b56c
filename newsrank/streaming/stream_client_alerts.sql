-- Per client and article, the first change that named the client and how many did.
WITH changes AS (
  SELECT DISTINCT update_id, article_id, arrived_at, title, body FROM article_updates WHERE lower(trim(op)) = 'upsert'
), named AS (
  SELECT client_id, ltrim(regexp_replace(
      ' ' || array_to_string(list_transform(regexp_extract_all(client_name, '[\pL\pN]+'), lambda w: lower(w)), ' '),
      ' (s a s|s a|sas|ltda|ltd|sa)$', '')) AS name
  FROM clean_companies
), texts AS (
  SELECT update_id, ' ' || array_to_string(list_transform(regexp_extract_all(unnest([title, body]), '[\pL\pN]+'), lambda w: lower(w)), ' ') || ' ' AS content
  FROM changes
), naming AS (
  SELECT DISTINCT client_id, update_id FROM named JOIN texts ON contains(content, ' ' || name || ' ')
  WHERE length(replace(name, ' ', '')) >= 4
)
SELECT client_id, article_id, min(arrived_at) AS alerted_at, arg_min(update_id, (arrived_at, update_id)) AS update_id, count(*) AS updates
FROM naming JOIN changes USING (update_id) GROUP BY client_id, article_id
