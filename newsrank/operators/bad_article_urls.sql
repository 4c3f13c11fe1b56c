-- Articles whose URL yields no source.
SELECT article_id, url, CASE WHEN url IS NULL THEN 'missing' ELSE 'no_path' END AS reason
FROM clean_articles WHERE source IS NULL
