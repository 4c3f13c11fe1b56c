-- Judged pairs per field, rule label and editor label.
SELECT 'participation' AS field, p.participation AS rule_label, e.participation AS editor_label, CAST(count(*) AS BIGINT) AS pairs
FROM editor_label_consensus e JOIN categorized_pairs p ON p.client_id = e.client_id AND p.article_id = e.article_id
WHERE e.participation IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'category', p.category, e.category, CAST(count(*) AS BIGINT)
FROM editor_label_consensus e JOIN categorized_pairs p ON p.client_id = e.client_id AND p.article_id = e.article_id
WHERE e.category IS NOT NULL GROUP BY ALL
