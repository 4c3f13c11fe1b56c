-- One label per judged pair: latest non-null value of each field (ties by
-- annotator), distinct canonical judgements, and whether editors disagree.
WITH canon AS (
  SELECT DISTINCT client_id, article_id,
    CASE lower(trim(participation)) WHEN 'cliente' THEN 'Cliente' WHEN 'sector' THEN 'Sector'
         WHEN 'no_aplica' THEN 'No_aplica' END AS participation,
    CASE lower(trim(category)) WHEN 'macroeconomia' THEN 'Macroeconomia' WHEN 'sostenibilidad' THEN 'Sostenibilidad'
         WHEN 'innovacion' THEN 'Innovacion' WHEN 'regulaciones' THEN 'Regulaciones' WHEN 'alianzas' THEN 'Alianzas'
         WHEN 'reputacion' THEN 'Reputacion' WHEN 'otra' THEN 'Otra' WHEN 'descartable' THEN 'Descartable' END AS category,
    annotator, labeled_at
  FROM pair_labels
)
SELECT client_id, article_id,
  first(participation ORDER BY labeled_at DESC, annotator ASC, participation ASC) FILTER (WHERE participation IS NOT NULL) AS participation,
  first(category ORDER BY labeled_at DESC, annotator ASC, category ASC) FILTER (WHERE category IS NOT NULL) AS category,
  CAST(count(*) AS BIGINT) AS judgements,
  (count(DISTINCT participation) > 1 OR count(DISTINCT category) > 1) AS disagree
FROM canon GROUP BY client_id, article_id
