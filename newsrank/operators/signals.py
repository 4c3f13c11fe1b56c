"""Signals of a pair: article date and recency, source volume and
reliability, and the pair's topic percentiles among the kept pairs.

The populations differ on purpose: source volumes and the maximum age use
every pair (discarded ones included); topic percentiles use kept pairs only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank import config
from newsrank.functions.dates import parse_compact_date
from newsrank.operators.ranking import percent_rank_of_counts
from newsrank.sources.scratch import write_scratch


def age_days(date: Column, as_of: dt.date | Column) -> Column:
    """Days from ``date`` to ``as_of``; negative for future dates."""
    return F.datediff(F.lit(as_of), date)


def max_age(pairs: DataFrame, as_of: dt.date) -> int | None:
    """Largest age over the pairs with a parseable date (one number)."""
    dated = pairs.select(age_days(parse_compact_date("end_date"), as_of).alias("age"))
    return dated.agg(F.max("age")).first()[0]


def recency(age: Column, oldest: int | Column | None) -> Column:
    """1 - age / oldest age; 1 for every dated row when the oldest age is 0;
    null without a date. Future dates give values above 1 (no clamping)."""
    most = F.lit(oldest).cast("double")
    return F.when(age.isNotNull() & (most == 0), F.lit(1.0)).otherwise(F.lit(1.0) - F.try_divide(age.cast("double"), most))


def article_recency(categorized: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per linked article: date, age in days and recency."""
    oldest = max_age(categorized, as_of)
    articles = categorized.select("article_id", "end_date").dropDuplicates(["article_id"])
    dated = articles.select(
        "article_id", parse_compact_date("end_date").alias("article_date")
    ).withColumn("age_days", age_days(F.col("article_date"), as_of))
    return dated.withColumn("recency", recency(F.col("age_days"), oldest))


def signal_counts(pairs: DataFrame, settings: config.Settings = config.DEFAULT) -> DataFrame:
    """(measure, source, value, n): all that the signals need to know of the
    other pairs, from one pass.

    ``source`` counts the pairs of each source, ``date`` those of each article
    date (in days since 1970), and each topic key the kept pairs of each index
    value. Counts of parts of the pairs add up to those of the whole. They are
    far fewer than the pairs: dates and indexes have few different values.
    """
    entry = lambda measure, source, value: F.struct(
        F.lit(measure).alias("measure"), F.lit(source).cast("string").alias("source"), F.lit(value).cast("long").alias("value")
    )
    kept = F.col("category") != config.DISCARDED
    entries = F.array(
        entry("source", F.col("source"), None),
        entry("date", None, F.unix_date(parse_compact_date("end_date"))),
        *[entry(t.key, None, F.when(kept, F.col(f"{t.key}_index"))) for t in settings.topics],
    )
    long = pairs.select(F.explode(entries).alias("e")).select("e.*").where("source is not null or value is not null")
    return long.groupBy("measure", "source", "value").agg(F.count(F.lit(1)).alias("n"))


def source_ranks(counts: DataFrame) -> DataFrame:
    """One row per source: its pair volume and its percentile rank by volume
    (share of sources with a strictly smaller volume)."""
    volume = counts.where("measure = 'source'").select("source", F.col("n").alias("source_count"))
    pct = percent_rank_of_counts(volume, [], "source_count", "source_reliability")
    return volume.join(F.broadcast(pct), "source_count").select("source", "source_count", "source_reliability")


def source_reliability(categorized: DataFrame) -> DataFrame:
    """Pair volume and percentile rank of every source (an article with k
    clients counts k times)."""
    volume = categorized.where(F.col("source").isNotNull()).groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    return source_ranks(volume.withColumn("measure", F.lit("source")))


SIGNAL_COLUMNS = [
    "client_id",
    "client_name",
    "article_id",
    "source",
    "url",
    "start_date",
    "end_date",
    "article_date",
    "title",
]


def pair_signals(
    categorized: DataFrame, as_of: dt.date, settings: config.Settings = config.DEFAULT, counts: DataFrame | None = None
) -> DataFrame:
    """Kept pairs with article date, topic percentiles, source volume,
    source reliability and recency.

    ``counts`` are the stored ``signal_counts`` of the pairs, if there are any.
    The lookup tables are written first: the planner then knows their size in
    bytes and broadcasts them only below Spark's own threshold.
    """
    if counts is None:
        counts = write_scratch(signal_counts(categorized, settings), "signal-counts")
    first_day = counts.where("measure = 'date'").agg(F.min("value")).head()[0]
    oldest = None if first_day is None else (as_of - dt.date(1970, 1, 1)).days - first_day
    sources = write_scratch(source_ranks(counts), "source-reliability")
    by_topic = counts.where(F.col("measure").isin(*settings.topic_keys))
    pct = write_scratch(percent_rank_of_counts(by_topic, ["measure"], "value", "percentile", weight="n"), "topic-percentiles")
    dated = categorized.withColumn("article_date", parse_compact_date("end_date")).withColumn(
        "recency", recency(age_days(F.col("article_date"), as_of), oldest)
    )
    out = dated.where(F.col("category") != config.DISCARDED).join(sources, "source", "left")
    for t in settings.topics:
        lookup = pct.where(F.col("measure") == t.key).select(
            F.col("value").cast("int").alias(f"{t.key}_index"), F.col("percentile").alias(f"{t.key}_percentile")
        )
        out = out.join(lookup, f"{t.key}_index", "left")
    return out.select(
        *SIGNAL_COLUMNS,
        *[f"{t.key}_percentile" for t in settings.topics],
        "participation",
        "category",
        "source_count",
        F.coalesce("source_reliability", F.lit(0.0)).alias("source_reliability"),
        "recency",
    )
