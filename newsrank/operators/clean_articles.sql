-- One row per article id: first row by url, dates, title and body; text
-- coerced to '', source = first http(s)://...'/' prefix, date = end_date
-- without '-' read as an eight-digit yyyyMMdd date.
SELECT article_id, url, start_date, end_date, title, body,
       coalesce(title, '') AS title_text,
       coalesce(body, '') AS body_text,
       nullif(regexp_extract(url, '(?is)https?://.+?/'), '') AS source,
       CASE WHEN regexp_full_match(replace(end_date, '-', ''), '[0-9]{8}')
            THEN CAST(try_strptime(replace(end_date, '-', ''), '%Y%m%d') AS DATE) END AS article_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY article_id
            ORDER BY url ASC NULLS FIRST, start_date ASC NULLS FIRST, end_date ASC NULLS FIRST,
                     title ASC NULLS FIRST, body ASC NULLS FIRST) AS rn
  FROM news_articles WHERE article_id IS NOT NULL
) WHERE rn = 1
