-- Per run date, with the articles dated until then alone: engagement with each
-- client's three best pairs and with all pairs in the following seven days.
WITH runs AS (
  SELECT CAST(unnest(range(DATE '2022-07-04', DATE '2022-09-05', INTERVAL 7 DAY)) AS DATE) AS run_date
), seen AS (
  SELECT run_date, p.*, a.article_date, run_date - a.article_date AS age
  FROM runs JOIN clean_articles a ON a.article_date <= run_date JOIN categorized_pairs p ON p.article_id = a.article_id
), volumes AS (
  SELECT run_date, source, percent_rank() OVER (PARTITION BY run_date ORDER BY count(*)) AS reliability
  FROM seen WHERE source IS NOT NULL GROUP BY run_date, source
), oldest AS (
  SELECT run_date, max(age) AS most FROM seen GROUP BY run_date
), ranked AS (
  SELECT run_date, client_id, article_id, category, participation, source, age,
    CASE category
      WHEN 'Macroeconomia' THEN percent_rank() OVER (PARTITION BY run_date ORDER BY macroeconomicas_index)
      WHEN 'Sostenibilidad' THEN percent_rank() OVER (PARTITION BY run_date ORDER BY sostenibilidad_index)
      WHEN 'Innovacion' THEN percent_rank() OVER (PARTITION BY run_date ORDER BY innovacion_index)
      WHEN 'Regulaciones' THEN percent_rank() OVER (PARTITION BY run_date ORDER BY regulaciones_index)
      WHEN 'Alianzas' THEN percent_rank() OVER (PARTITION BY run_date ORDER BY alianzas_index)
      WHEN 'Reputacion' THEN percent_rank() OVER (PARTITION BY run_date ORDER BY reputacion_index)
      ELSE 0 END AS own_share
  FROM seen WHERE category <> 'Descartable'
), scored AS (
  SELECT r.*, w.participation_weight * coalesce(t.weight, 0.5)
    + (coalesce(v.reliability, 0) + if(o.most = 0, 1.0, 1.0 - age / CAST(o.most AS DOUBLE))) AS score
  FROM ranked r JOIN participation_weights w USING (participation) JOIN oldest o USING (run_date)
  LEFT JOIN topics t ON t.label = r.category LEFT JOIN volumes v ON v.run_date = r.run_date AND v.source = r.source
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY run_date, client_id ORDER BY score DESC, own_share DESC, article_id) AS place,
    EXISTS (FROM clean_feedback f WHERE f.client_id = s.client_id AND f.article_id = s.article_id
      AND f.action IN ('open', 'save', 'share')
      AND CAST(f.event_time AS DATE) > s.run_date AND CAST(f.event_time AS DATE) <= s.run_date + 7) AS engaged
  FROM scored s
)
SELECT run_date, count(DISTINCT client_id) AS clients,
  count(*) FILTER (place <= 3) AS top_pairs, count(*) FILTER (place <= 3 AND engaged) AS top_engaged,
  count(*) FILTER (place <= 3 AND engaged) / CAST(nullif(count(*) FILTER (place <= 3), 0) AS DOUBLE) AS top_rate,
  count(place) AS all_pairs, count(*) FILTER (engaged) AS all_engaged,
  count(*) FILTER (engaged) / CAST(nullif(count(place), 0) AS DOUBLE) AS all_rate
FROM runs LEFT JOIN placed USING (run_date) GROUP BY run_date
