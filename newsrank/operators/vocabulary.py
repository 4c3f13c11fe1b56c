"""Words that tell a topic's articles from all others, to extend the lexicon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrank import config
from newsrank.operators.sketches import WORD_PATTERN
from newsrank.sources.lexicon import lexicon_terms


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def lexicon_candidates(articles: DataFrame, topics: DataFrame, topic_lexicon: DataFrame, k: int = 20) -> DataFrame:
    """Per topic, the ``k`` words most typical of its articles that no lexicon
    term holds, alone or with a plural ending.

    ``articles`` is clean_articles and ``topics`` has (article_id, topic). The
    score is the log-likelihood ratio of word and topic; only words more common
    inside the topic than outside qualify. Ties go to the word first in order.
    """
    held = F.explode(F.transform(_words(F.col("term")), lambda w: F.array(w, *[F.concat(w, F.lit(e)) for e in config.PLURAL_ENDINGS])))
    known = lexicon_terms(topic_lexicon).select(held.alias("forms")).select(F.explode("forms").alias("word")).distinct()
    text = F.concat_ws(" ", "title_text", "body_text")
    used = articles.select("article_id", F.explode(F.array_distinct(_words(text))).alias("word"))
    per_topic = used.join(topics.select("article_id", "topic"), "article_id").groupBy("topic", "word").agg(F.count(F.lit(1)).alias("a"))
    per_word = per_topic.groupBy("word").agg(F.sum("a").alias("_all"))
    sizes = topics.groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    total = topics.agg(F.count(F.lit(1)).alias("_total"))
    counts = (
        per_topic.where(F.col("topic") != config.NO_TOPIC)
        .join(known, "word", "left_anti")
        .join(per_word, "word")
        .join(F.broadcast(sizes), "topic")  # one row per topic
        .join(F.broadcast(total))  # one row
        .withColumns({"b": F.col("_all") - F.col("a"), "m": F.col("_total") - F.col("n")})
        .where(F.col("a") * F.col("m") > F.col("b") * F.col("n"))
    )

    def part(seen: Column, size: str, of: Column) -> Column:
        expected = F.col(size) * of / F.col("_total")
        return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)

    a, b, every = F.col("a"), F.col("b"), F.col("_all")
    rest = F.col("_total") - every
    score = 2 * (part(a, "n", every) + part(b, "m", every) + part(F.col("n") - a, "n", rest) + part(F.col("m") - b, "m", rest))
    best = Window.partitionBy("topic").orderBy(F.desc("score"), "word")
    ranked = counts.withColumn("score", score).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("topic", "rank", "word", a.alias("articles"), b.alias("other_articles"), "score")
