-- Pairs and distinct clients per label combination.
SELECT participation, topic, category, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(DISTINCT client_id) AS BIGINT) AS clients
FROM categorized_pairs GROUP BY ALL
