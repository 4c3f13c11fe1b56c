-- Every client and article that names it: the words of the name, without a
-- legal form at its end, stand directly one after another in title or body.
WITH named AS (
  SELECT client_id, ltrim(regexp_replace(
      ' ' || array_to_string(list_transform(regexp_extract_all(client_name, '[\pL\pN]+'), lambda w: lower(w)), ' '),
      ' (s a s|s a|sas|ltda|ltd|sa)$', '')) AS name
  FROM clean_companies
), phrases AS (
  SELECT client_id, string_split(name, ' ') AS name_words FROM named WHERE length(replace(name, ' ', '')) >= 4
), texts AS (
  SELECT article_id, unnest([0, 1]) AS in_body, unnest([title_text, body_text]) AS content FROM clean_articles
), split_texts AS (
  SELECT article_id, in_body, list_transform(regexp_extract_all(content, '[\pL\pN]+'), lambda w: lower(w)) AS found FROM texts
), places AS (
  SELECT article_id, in_body, found, unnest(range(1, len(found) + 1)) AS place FROM split_texts
), begun AS (
  SELECT client_id, article_id, in_body
  FROM places JOIN phrases ON found[place] = name_words[1] AND found[place : place + len(name_words) - 1] = name_words
)
SELECT client_id, article_id,
  CAST(count(*) FILTER (in_body = 0) AS INTEGER) AS title_hits,
  CAST(count(*) FILTER (in_body = 1) AS INTEGER) AS body_hits,
  (client_id, article_id) IN (SELECT (client_id, article_id) FROM clean_links) AS linked
FROM begun GROUP BY client_id, article_id
