-- First deliverable: team tag, pair, participation and category of every pair.
SELECT DISTINCT 'newsrank' AS team, client_id, article_id, participation, category
FROM categorized_pairs
