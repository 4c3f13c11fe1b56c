-- Base table plus participation, topic flags, topic indexes, dominant topic and final category.
-- An article concerns the client if it names it, else the sector if it names
-- the subsector or the industry group.
WITH concerned AS (
  SELECT client_id AS c, article_id AS a,
    CASE
      WHEN name_title_hits + name_body_hits > 0 THEN 'Cliente'
      WHEN sector_title_hits + sector_body_hits + industry_title_hits + industry_body_hits > 0 THEN 'Sector'
      ELSE 'No_aplica'
    END AS participation
  FROM pair_counts
)
SELECT p.*, c.participation,
  CAST(macroeconomicas_index > 0 AS INTEGER) AS macroeconomicas_present,
  CAST(sostenibilidad_index > 0 AS INTEGER) AS sostenibilidad_present,
  CAST(innovacion_index > 0 AS INTEGER) AS innovacion_present,
  CAST(regulaciones_index > 0 AS INTEGER) AS regulaciones_present,
  CAST(alianzas_index > 0 AS INTEGER) AS alianzas_present,
  CAST(reputacion_index > 0 AS INTEGER) AS reputacion_present,
  t.* EXCLUDE (article_id),
  CASE WHEN c.participation = 'No_aplica' THEN 'Descartable' WHEN t.topic = 'Ninguna' THEN 'Otra' ELSE t.topic END AS category
FROM pair_counts p JOIN concerned c ON c.c = p.client_id AND c.a = p.article_id
JOIN article_dominant_topic t ON t.article_id = p.article_id
