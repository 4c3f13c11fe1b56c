-- Normalised names held by two or more client ids.
SELECT match_name, list_sort(list_distinct(list(client_id))) AS client_ids, CAST(count(DISTINCT client_id) AS BIGINT) AS clients
FROM clean_companies WHERE match_name IS NOT NULL AND match_name <> ''
GROUP BY match_name HAVING count(DISTINCT client_id) > 1
