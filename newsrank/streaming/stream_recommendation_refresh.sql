-- using news_articles = merged_raw_articles
-- The recommendation deliverable computed over the merged articles.
SELECT * FROM recommendation_deliverable
