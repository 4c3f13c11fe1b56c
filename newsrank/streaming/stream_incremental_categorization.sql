-- using news_articles = merged_raw_articles
-- The categorisation deliverable computed over the merged articles.
SELECT * FROM categorization_deliverable
