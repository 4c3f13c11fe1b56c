-- The article table after the whole change feed is applied.
SELECT * FROM merged_articles
