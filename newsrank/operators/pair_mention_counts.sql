-- Per clean link: literal, case-insensitive, non-overlapping occurrences of
-- the client's name, subsector and industry group in title and body.
SELECT l.client_id, l.article_id,
  CAST(CASE WHEN coalesce(c.match_name, '') = '' THEN 0 ELSE (length(lower(a.title_text)) - length(replace(lower(a.title_text), lower(c.match_name), ''))) // length(lower(c.match_name)) END AS INTEGER) AS name_title_hits,
  CAST(CASE WHEN coalesce(c.match_name, '') = '' THEN 0 ELSE (length(lower(a.body_text)) - length(replace(lower(a.body_text), lower(c.match_name), ''))) // length(lower(c.match_name)) END AS INTEGER) AS name_body_hits,
  CAST(CASE WHEN coalesce(c.subsector, '') = '' THEN 0 ELSE (length(lower(a.title_text)) - length(replace(lower(a.title_text), lower(c.subsector), ''))) // length(lower(c.subsector)) END AS INTEGER) AS sector_title_hits,
  CAST(CASE WHEN coalesce(c.subsector, '') = '' THEN 0 ELSE (length(lower(a.body_text)) - length(replace(lower(a.body_text), lower(c.subsector), ''))) // length(lower(c.subsector)) END AS INTEGER) AS sector_body_hits,
  CAST(CASE WHEN coalesce(c.industry_group, '') = '' THEN 0 ELSE (length(lower(a.title_text)) - length(replace(lower(a.title_text), lower(c.industry_group), ''))) // length(lower(c.industry_group)) END AS INTEGER) AS industry_title_hits,
  CAST(CASE WHEN coalesce(c.industry_group, '') = '' THEN 0 ELSE (length(lower(a.body_text)) - length(replace(lower(a.body_text), lower(c.industry_group), ''))) // length(lower(c.industry_group)) END AS INTEGER) AS industry_body_hits
FROM clean_links l JOIN clean_companies c USING (client_id) JOIN clean_articles a USING (article_id)
