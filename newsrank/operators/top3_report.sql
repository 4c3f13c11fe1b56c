-- Score breakdown of each client's top three, by client and rank, first 300.
SELECT client_id, client_name, article_id, source, title, participation, category,
       source_reliability, recency, participation_weight, category_weight, score,
       own_topic_percentile, rank
FROM ranked_pairs WHERE rank <= 3 ORDER BY client_id, rank LIMIT 300
