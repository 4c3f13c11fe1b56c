-- The merged articles in the shape of the raw article table.
SELECT article_id, url, start_date, end_date, title, body FROM merged_articles
