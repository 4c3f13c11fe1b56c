-- Kept, dated pairs per client subsector, week (Monday) and category.
SELECT c.subsector, CAST(date_trunc('week', a.article_date) AS DATE) AS week_start, p.category,
       CAST(count(*) AS BIGINT) AS pairs, CAST(count(DISTINCT p.article_id) AS BIGINT) AS articles
FROM categorized_pairs p JOIN clean_companies c USING (client_id) JOIN clean_articles a USING (article_id)
WHERE p.category <> 'Descartable' AND a.article_date IS NOT NULL
GROUP BY ALL
