-- Second deliverable: team tag, pair, labels and rank of every kept pair.
SELECT DISTINCT 'newsrank' AS team, client_id, article_id, participation, category, rank
FROM ranked_pairs
