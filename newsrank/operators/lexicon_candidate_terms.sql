-- The 20 words per topic with the highest log-likelihood ratio that no lexicon term holds.
WITH labelled AS (
  SELECT topic, list_distinct(regexp_extract_all(lower(title_text || ' ' || body_text), '[\p{L}\p{N}]+')) AS words
  FROM clean_articles JOIN article_dominant_topic USING (article_id)
), lexicon_words AS (
  SELECT DISTINCT w || ending AS word
  FROM (SELECT unnest(regexp_extract_all(lower(term), '[\p{L}\p{N}]+')) AS w FROM lexicon_terms),
    (VALUES (''), ('s'), ('es'), ('ses')) AS endings(ending)
), uses AS (
  SELECT topic, word, count(*) AS a FROM (SELECT topic, unnest(words) AS word FROM labelled) GROUP BY ALL
), sizes AS (
  SELECT topic, count(*) AS n, sum(count(*)) OVER () AS everything FROM labelled GROUP BY topic
), cells AS (
  SELECT topic, word, a, sum(a) OVER (PARTITION BY word) - a AS b, n, everything - n AS m, everything FROM uses JOIN sizes USING (topic)
), observed AS (
  SELECT topic, word, a, b, unnest([
    {'o': a, 'e': n * (a + b) / everything}, {'o': b, 'e': m * (a + b) / everything},
    {'o': n - a, 'e': n * (everything - a - b) / everything}, {'o': m - b, 'e': m * (everything - a - b) / everything}]) AS cell
  FROM cells WHERE a * m > b * n AND topic <> 'Ninguna' AND word NOT IN (SELECT word FROM lexicon_words)
), scored AS (
  SELECT topic, word, a, b, 2 * sum(if(cell.o > 0, cell.o * ln(cell.o / nullif(cell.e, 0)), 0)) AS score FROM observed GROUP BY ALL
)
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY round(score, 9) DESC, word) AS INTEGER) AS rank, word,
  CAST(a AS BIGINT) AS articles, CAST(b AS BIGINT) AS other_articles, score
FROM scored QUALIFY rank <= 20
