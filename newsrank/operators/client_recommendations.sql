-- Ranked list of the client with the most kept pairs (lowest id on ties).
SELECT article_id, title, source, category, score, rank FROM ranked_pairs
WHERE client_id = (SELECT client_id FROM ranked_pairs GROUP BY client_id
                   ORDER BY count(*) DESC, client_id LIMIT 1)
