-- Per linked article: clients, direct hits and sector hits.
SELECT article_id, CAST(count(*) AS BIGINT) AS linked_clients,
       CAST(count(*) FILTER (WHERE participation = 'Cliente') AS BIGINT) AS client_hits,
       CAST(count(*) FILTER (WHERE participation = 'Sector') AS BIGINT) AS sector_hits
FROM categorized_pairs GROUP BY article_id
