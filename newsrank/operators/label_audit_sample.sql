-- First 100 pairs with participation Cliente, topic and category Macroeconomia.
SELECT client_id, client_name, article_id, title, participation, topic, category,
       macroeconomicas_index, sostenibilidad_index, innovacion_index, regulaciones_index, alianzas_index, reputacion_index
FROM categorized_pairs
WHERE participation = 'Cliente' AND topic = 'Macroeconomia' AND category = 'Macroeconomia'
ORDER BY client_id, article_id LIMIT 100
