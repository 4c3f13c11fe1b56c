-- Clients with no kept pair, with the reason.
SELECT c.client_id, c.client_name,
       CASE WHEN c.client_id IN (SELECT client_id FROM clean_links) THEN 'all_discarded' ELSE 'no_links' END AS reason
FROM clean_companies c
WHERE c.client_id NOT IN (SELECT client_id FROM categorized_pairs WHERE category <> 'Descartable')
