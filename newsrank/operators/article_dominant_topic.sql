-- Per article: topic indexes (a title hit counts three times) and the topic with the highest one.
WITH hits AS (
  UNPIVOT article_topic_counts ON COLUMNS(* EXCLUDE (article_id)) INTO NAME counter VALUE n
), indexes AS (
  SELECT article_id, label, precedence, topic_key, sum(n * if(counter LIKE '%title%', 3, 1)) AS points
  FROM hits JOIN topics ON starts_with(counter, topic_key) GROUP BY ALL
), wide AS (
  PIVOT (SELECT article_id, topic_key || '_index' AS name, CAST(points AS INTEGER) AS points FROM indexes)
  ON name IN ('macroeconomicas_index', 'sostenibilidad_index', 'innovacion_index', 'regulaciones_index', 'alianzas_index', 'reputacion_index')
  USING max(points) GROUP BY article_id
), strongest AS (
  SELECT article_id, arg_max(label, 10 * points - precedence) AS topic FROM indexes WHERE points > 0 GROUP BY article_id
)
SELECT wide.*, coalesce(topic, 'Ninguna') AS topic FROM wide LEFT JOIN strongest USING (article_id)
