-- Base table: clean links with normalised name, article fields, mention
-- counts, topic counts and source.
SELECT l.client_id, c.match_name AS client_name, l.article_id, a.url, a.start_date, a.end_date, a.title,
  m.name_title_hits, m.name_body_hits, m.sector_title_hits, m.sector_body_hits,
  m.industry_title_hits, m.industry_body_hits,
  t.macroeconomicas_title_hits, t.macroeconomicas_body_hits, t.sostenibilidad_title_hits, t.sostenibilidad_body_hits,
  t.innovacion_title_hits, t.innovacion_body_hits, t.regulaciones_title_hits, t.regulaciones_body_hits,
  t.alianzas_title_hits, t.alianzas_body_hits, t.reputacion_title_hits, t.reputacion_body_hits,
  a.source
FROM clean_links l
JOIN clean_companies c USING (client_id)
JOIN clean_articles a USING (article_id)
JOIN pair_mention_counts m ON m.client_id = l.client_id AND m.article_id = l.article_id
JOIN article_topic_counts t ON t.article_id = l.article_id
