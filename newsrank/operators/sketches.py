"""Approximate aggregates: distinct counts, quantiles and frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank import config


#: Estimates up to this are replaced by exact counts; well above the 10 that must be exact.
EXACT = 20


def approx_distinct(df: DataFrame, by: list, value: str, out: str, relative_sd: float = 0.01) -> DataFrame:
    """Distinct ``value`` per group: a HyperLogLog++ estimate (mergeable
    sketches, combined map-side), and the exact number where that is small."""
    guessed = df.groupBy(*by).agg(F.approx_count_distinct(value, relative_sd).cast("long").alias("_guess"))
    small = df.join(guessed.where(F.col("_guess") <= EXACT), by, "left_semi")
    exact = small.groupBy(*by).agg(F.count_distinct(value).alias("_exact"))
    return guessed.join(exact, by, "left").select(*by, F.coalesce("_exact", "_guess").alias(out))


def approx_topic_index_quantiles(
    kept: DataFrame,
    settings: config.Settings = config.DEFAULT,
    quantiles=(0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per topic and quantile q, a topic index value whose rank is within
    n / ``accuracy`` of ceil(q * n) (Greenwald-Khanna summaries per task)."""
    long = kept.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(t.key).alias("topic"), F.col(f"{t.key}_index").alias("v"))
                    for t in settings.topics
                ]
            )
        ).alias("x")
    ).select("x.topic", "x.v")
    qs = [float(q) for q in quantiles]
    per = long.groupBy("topic").agg(F.percentile_approx("v", qs, accuracy).alias("vals"))
    return per.select(
        "topic",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("vals").alias("value"))).alias("z"),
    ).select("topic", F.col("z.q").alias("q"), F.col("z.value").cast("int").alias("value"))


# A word: a maximal run of Unicode letters or digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def body_words(articles: DataFrame) -> DataFrame:
    """One row per word occurrence in the bodies, lower-cased."""
    return articles.select(F.explode(F.regexp_extract_all(F.lower("body_text"), F.lit(WORD_PATTERN), 0)).alias("word"))


def frequent_words(articles: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent body words with their counts.

    The counts are exact (a word count pre-aggregated in every task, so
    frequent words are combined before the shuffle); the top ``k`` is taken
    with a bounded top-n sort, ties broken by the word.
    """
    counts = body_words(articles).groupBy("word").agg(F.count(F.lit(1)).alias("count_estimate"))
    return counts.orderBy(F.desc("count_estimate"), "word").limit(k)
