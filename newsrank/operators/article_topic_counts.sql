-- Per article, whole-word matches of each topic's terms in title and body
-- (plural endings allowed), counted on word-marked text.
SELECT a.article_id,
  CAST(coalesce(len(regexp_extract_all(a.mtitle, (SELECT pattern FROM topic_regex WHERE topic = 'macroeconomicas'))), 0) AS INTEGER) AS macroeconomicas_title_hits,
  CAST(coalesce(len(regexp_extract_all(a.mbody, (SELECT pattern FROM topic_regex WHERE topic = 'macroeconomicas'))), 0) AS INTEGER) AS macroeconomicas_body_hits,
  CAST(coalesce(len(regexp_extract_all(a.mtitle, (SELECT pattern FROM topic_regex WHERE topic = 'sostenibilidad'))), 0) AS INTEGER) AS sostenibilidad_title_hits,
  CAST(coalesce(len(regexp_extract_all(a.mbody, (SELECT pattern FROM topic_regex WHERE topic = 'sostenibilidad'))), 0) AS INTEGER) AS sostenibilidad_body_hits,
  CAST(coalesce(len(regexp_extract_all(a.mtitle, (SELECT pattern FROM topic_regex WHERE topic = 'innovacion'))), 0) AS INTEGER) AS innovacion_title_hits,
  CAST(coalesce(len(regexp_extract_all(a.mbody, (SELECT pattern FROM topic_regex WHERE topic = 'innovacion'))), 0) AS INTEGER) AS innovacion_body_hits,
  CAST(coalesce(len(regexp_extract_all(a.mtitle, (SELECT pattern FROM topic_regex WHERE topic = 'regulaciones'))), 0) AS INTEGER) AS regulaciones_title_hits,
  CAST(coalesce(len(regexp_extract_all(a.mbody, (SELECT pattern FROM topic_regex WHERE topic = 'regulaciones'))), 0) AS INTEGER) AS regulaciones_body_hits,
  CAST(coalesce(len(regexp_extract_all(a.mtitle, (SELECT pattern FROM topic_regex WHERE topic = 'alianzas'))), 0) AS INTEGER) AS alianzas_title_hits,
  CAST(coalesce(len(regexp_extract_all(a.mbody, (SELECT pattern FROM topic_regex WHERE topic = 'alianzas'))), 0) AS INTEGER) AS alianzas_body_hits,
  CAST(coalesce(len(regexp_extract_all(a.mtitle, (SELECT pattern FROM topic_regex WHERE topic = 'reputacion'))), 0) AS INTEGER) AS reputacion_title_hits,
  CAST(coalesce(len(regexp_extract_all(a.mbody, (SELECT pattern FROM topic_regex WHERE topic = 'reputacion'))), 0) AS INTEGER) AS reputacion_body_hits
FROM marked_articles a
