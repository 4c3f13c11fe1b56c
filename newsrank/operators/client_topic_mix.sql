-- Per client and category of its kept pairs: pairs and share.
SELECT client_id, category, CAST(count(*) AS BIGINT) AS pairs,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY client_id) AS DOUBLE) AS share
FROM categorized_pairs WHERE category <> 'Descartable' GROUP BY client_id, category
