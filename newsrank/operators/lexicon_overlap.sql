-- Lower-cased terms held by more than one lexicon row.
SELECT lower(term) AS term, list_sort(list_distinct(list(topic))) AS topics, CAST(count(*) AS BIGINT) AS occurrences
FROM lexicon_terms GROUP BY lower(term) HAVING count(*) > 1
