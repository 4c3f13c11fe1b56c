-- One row per non-null lexicon term with its 0-based position.
SELECT topic, CAST(term_pos AS INTEGER) AS term_pos, term FROM (
  SELECT topic, generate_subscripts(terms, 1) - 1 AS term_pos, unnest(terms) AS term
  FROM topic_lexicon
) WHERE term IS NOT NULL
