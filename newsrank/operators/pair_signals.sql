-- Kept pairs with date, topic percentiles among kept pairs, source volume and
-- reliability (0 for a null source) and recency.
WITH kept AS (
  SELECT p.*, r.article_date, r.recency
  FROM categorized_pairs p JOIN article_recency r USING (article_id)
  WHERE p.category <> 'Descartable'
)
SELECT k.client_id, k.client_name, k.article_id, k.source, k.url, k.start_date, k.end_date, k.article_date, k.title,
  CAST(percent_rank() OVER (ORDER BY k.macroeconomicas_index) AS DOUBLE) AS macroeconomicas_percentile,
  CAST(percent_rank() OVER (ORDER BY k.sostenibilidad_index) AS DOUBLE) AS sostenibilidad_percentile,
  CAST(percent_rank() OVER (ORDER BY k.innovacion_index) AS DOUBLE) AS innovacion_percentile,
  CAST(percent_rank() OVER (ORDER BY k.regulaciones_index) AS DOUBLE) AS regulaciones_percentile,
  CAST(percent_rank() OVER (ORDER BY k.alianzas_index) AS DOUBLE) AS alianzas_percentile,
  CAST(percent_rank() OVER (ORDER BY k.reputacion_index) AS DOUBLE) AS reputacion_percentile,
  k.participation, k.category, s.source_count,
  CAST(coalesce(s.source_reliability, 0.0) AS DOUBLE) AS source_reliability,
  k.recency
FROM kept k LEFT JOIN source_reliability s USING (source)
