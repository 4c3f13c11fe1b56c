"""The topic lexicon: a small parameter table of topic -> ordered terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsrank import config
from newsrank.functions.text import term_alternation


def lexicon_terms(topic_lexicon: DataFrame) -> DataFrame:
    """One row per non-null term: ``topic``, 0-based ``term_pos``, ``term``.

    Null elements are skipped but keep their position counted.
    """
    return (
        topic_lexicon.select("topic", F.posexplode("terms").alias("term_pos", "term"))
        .where(F.col("term").isNotNull())
        .select("topic", F.col("term_pos").cast("int"), "term")
    )


def clean_lexicon(topic_lexicon: DataFrame) -> DataFrame:
    """The lexicon without null terms and without terms that repeat an earlier
    one of the same topic, case aside. A term of two topics stays in both."""
    first = F.row_number().over(Window.partitionBy("topic", F.lower("term")).orderBy("term_pos")) == 1
    kept = lexicon_terms(topic_lexicon).withColumn("_first", first).where("_first")
    terms = F.transform(F.sort_array(F.collect_list(F.struct("term_pos", "term"))), lambda t: t["term"])
    cleaned = kept.groupBy("topic").agg(terms.alias("terms"))
    none = F.array().cast("array<string>")
    return topic_lexicon.select("topic").join(cleaned, "topic", "left").select("topic", F.coalesce("terms", none).alias("terms"))


def read_lexicon_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON object ``{topic: [term, ...]}`` into the lexicon schema,
    keeping the key order and the term order of the file (UTF-8). Anything
    else in the file is an error."""
    whole = spark.read.text(path, wholetext=True)
    parsed = whole.select(F.from_json("value", "map<string,array<string>>", {"mode": "FAILFAST"}).alias("m"))
    return parsed.select(F.posexplode("m").alias("topic_pos", "topic", "terms")).orderBy(
        "topic_pos"
    ).select("topic", "terms")


def topic_patterns(
    topic_lexicon: DataFrame,
    settings: config.Settings = config.DEFAULT,
    plural_endings=config.PLURAL_ENDINGS,
) -> dict[str, str]:
    """One constant regex per configured topic, built from the lexicon, for
    lower-cased text.

    The lexicon is a parameter table (one row per topic), so it is read on
    the driver to build constant patterns: constant patterns are compiled
    once per task instead of once per row. Terms are lower-cased by Spark, the
    same way as the text they are matched against. A topic missing from the
    lexicon matches nothing.
    """
    rows = (
        lexicon_terms(topic_lexicon)
        .select("topic", "term_pos", F.lower("term").alias("term"))
        .orderBy("topic", "term_pos")
        .collect()
    )
    terms: dict[str, list[str]] = {}
    for r in rows:
        terms.setdefault(r["topic"], []).append(r["term"])
    return {
        k: term_alternation(terms.get(k, []), plural_endings, ignore_case=False) for k in settings.topic_keys
    }
