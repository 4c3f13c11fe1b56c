-- Events on recommended pairs per category and action.
SELECT d.category, f.action, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT f.client_id) AS BIGINT) AS clients
FROM clean_feedback f JOIN recommendation_deliverable d ON d.client_id = f.client_id AND d.article_id = f.article_id
GROUP BY ALL
