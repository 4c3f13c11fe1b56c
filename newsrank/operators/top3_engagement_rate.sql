-- Per client: top-three pairs, engaged ones, and the rate.
WITH top AS (SELECT client_id, article_id FROM recommendation_deliverable WHERE rank <= 3),
eng AS (SELECT DISTINCT client_id, article_id FROM clean_feedback WHERE action IN ('open', 'save', 'share'))
SELECT t.client_id, CAST(count(*) AS BIGINT) AS top_pairs, CAST(count(e.client_id) AS BIGINT) AS engaged_pairs,
       count(e.client_id) / CAST(count(*) AS DOUBLE) AS rate
FROM top t LEFT JOIN eng e ON e.client_id = t.client_id AND e.article_id = t.article_id
GROUP BY t.client_id
