-- Per topic, one RE2 pattern over word-marked lower-case text: every run of
-- letters, digits and '_' is wrapped in chr(1) ... chr(2), so a whole-word
-- match starts at chr(1) and ends at chr(2). Terms are marked and escaped the
-- same way; an optional plural ending may precede the closing mark.
SELECT topic,
       '(?:' || string_agg(rtrim(regexp_replace(
                  regexp_replace(lower(term), '([\pL\pN_]+)', chr(1) || '\1' || chr(2), 'g'),
                  '([\\.^$|?*+()\[\]{}])', '\\\1', 'g'), chr(2)), '|' ORDER BY term_pos)
       || ')(?:s|es|ses)?' || chr(2) AS pattern,
       '(?:' || string_agg(rtrim(regexp_replace(
                  regexp_replace(lower(term), '([\pL\pN_]+)', chr(1) || '\1' || chr(2), 'g'),
                  '([\\.^$|?*+()\[\]{}])', '\\\1', 'g'), chr(2)), '|' ORDER BY term_pos)
       || ')' || chr(2) AS exact_pattern
FROM lexicon_terms GROUP BY topic
