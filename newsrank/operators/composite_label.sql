-- Participation and topic joined by a bar, or 'Descartable' when both are empty.
SELECT client_id, article_id,
       CASE WHEN participation = 'No_aplica' AND topic = 'Ninguna' THEN 'Descartable'
            ELSE participation || '|' || topic END AS composite_label
FROM categorized_pairs
