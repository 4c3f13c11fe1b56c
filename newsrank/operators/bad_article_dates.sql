-- Articles with missing, malformed, future or inverted dates (first problem).
SELECT article_id, end_date, start_date, problem FROM (
  SELECT article_id, end_date, start_date,
    CASE WHEN end_date IS NULL THEN 'missing'
         WHEN article_date IS NULL THEN 'malformed'
         WHEN article_date > DATE '2022-09-01' THEN 'future'
         WHEN (CASE WHEN regexp_full_match(replace(start_date, '-', ''), '[0-9]{8}')
                    THEN CAST(try_strptime(replace(start_date, '-', ''), '%Y%m%d') AS DATE) END) > article_date
              THEN 'start_after_end' END AS problem
  FROM clean_articles
) WHERE problem IS NOT NULL
