-- Per lexicon term alone: articles with a whole-word match and total matches.
WITH term_regex AS (
  SELECT topic, term_pos, term,
         rtrim(regexp_replace(regexp_replace(lower(term), '([\pL\pN_]+)', chr(1) || '\1' || chr(2), 'g'),
               '([\\.^$|?*+()\[\]{}])', '\\\1', 'g'), chr(2)) || '(?:s|es|ses)?' || chr(2) AS pattern
  FROM lexicon_terms
), hits AS (
  SELECT r.topic, r.term_pos, r.term,
         len(regexp_extract_all(a.mtitle, r.pattern)) + len(regexp_extract_all(a.mbody, r.pattern)) AS m
  FROM term_regex r CROSS JOIN marked_articles a
)
SELECT topic, term_pos, term, CAST(count(*) FILTER (WHERE m > 0) AS BIGINT) AS articles,
       CAST(coalesce(sum(m), 0) AS BIGINT) AS matches
FROM hits GROUP BY ALL
