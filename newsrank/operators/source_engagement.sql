-- Events per article source and action.
SELECT a.source, f.action, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT f.client_id) AS BIGINT) AS clients,
       CAST(count(DISTINCT f.article_id) AS BIGINT) AS articles
FROM clean_feedback f JOIN clean_articles a USING (article_id) WHERE a.source IS NOT NULL GROUP BY ALL
