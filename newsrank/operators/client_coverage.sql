-- Clients with a kept pair, and all clients of the master.
SELECT CAST((SELECT count(DISTINCT client_id) FROM categorized_pairs WHERE category <> 'Descartable') AS BIGINT) AS covered_clients,
       CAST((SELECT count(DISTINCT client_id) FROM clean_companies) AS BIGINT) AS total_clients
