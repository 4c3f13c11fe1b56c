"""Rankings as they would have been on many past dates, from one table of pairs.

On a run date only articles dated until then exist, and every signal is relative
to those. The pairs are counted once by the first run date that sees them; each
date's source volumes and topic histograms are sums over those counts. Only the
narrow rows of kept pairs are then repeated for every date that sees them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrank import config
from newsrank.functions.dates import parse_compact_date, utc_date
from newsrank.operators.ranking import percent_rank_of_counts
from newsrank.operators.scoring import best_first, with_score
from newsrank.operators.signals import age_days, recency
from newsrank.sources.scratch import write_scratch


def _dates(run_dates: Sequence[dt.date]) -> Column:
    return F.array(*[F.lit(d) for d in sorted(set(run_dates))])


def _on_every_date(df: DataFrame, run_dates: Sequence[dt.date]) -> DataFrame:
    """Rows repeated as ``run_date`` for each run date from their ``first`` on."""
    return df.withColumn("run_date", F.explode(F.filter(_dates(run_dates), lambda d: d >= F.col("first")))).drop("first")


def _own_index(settings: config.Settings) -> Column:
    """The index of the topic that the pair is categorised under; null for 'Otra'."""
    return F.coalesce(*[F.when(F.col("category") == t.label, F.col(f"{t.key}_index")) for t in settings.topics])


def dated_scores(categorized: DataFrame, run_dates: Sequence[dt.date], settings: config.Settings = config.DEFAULT) -> DataFrame:
    """(run_date, client_id, article_id, score, own_topic_percentile, ...) of
    every kept pair on every run date on or after its article's date.

    Articles without a date are left out. Articles dated after a run date never
    change its scores.
    """
    first = F.array_min(F.filter(_dates(run_dates), lambda d: d >= F.col("article_date")))
    indexes = [f"{t.key}_index" for t in settings.topics]
    seen = (
        categorized.withColumn("article_date", parse_compact_date("end_date"))
        .withColumn("first", first)
        .where("first is not null")
        .select("client_id", "article_id", "source", "participation", "category", "article_date", "first", *indexes)
    )
    seen = write_scratch(seen, "dated-pairs")
    oldest = seen.agg(F.min("article_date")).head()[0]

    volumes = _on_every_date(seen.where("source is not null").groupBy("source", "first").agg(F.count(F.lit(1)).alias("n")), run_dates)
    volumes = volumes.groupBy("run_date", "source").agg(F.sum("n").alias("source_count"))
    share = percent_rank_of_counts(volumes, ["run_date"], "source_count", "source_reliability")
    sources = write_scratch(volumes.join(share, ["run_date", "source_count"]).drop("source_count"), "source-reliability")

    kept = seen.where(F.col("category") != config.DISCARDED)
    topics = F.explode(F.array(*[F.struct(F.lit(t.label).alias("category"), F.col(f"{t.key}_index").alias("own_index")) for t in settings.topics]))
    counts = kept.select("first", topics.alias("t")).groupBy("first", "t.category", "t.own_index").agg(F.count(F.lit(1)).alias("n"))
    shares = percent_rank_of_counts(
        _on_every_date(counts, run_dates), ["run_date", "category"], "own_index", "own_topic_percentile", weight="n"
    )
    shares = write_scratch(shares, "topic-percentiles")

    narrow = kept.withColumn("own_index", _own_index(settings)).drop(*indexes)
    dated = (
        _on_every_date(narrow, run_dates)
        .join(sources, ["run_date", "source"], "left")
        .join(shares, ["run_date", "category", "own_index"], "left")
        .fillna(0.0, ["source_reliability", "own_topic_percentile"])
    )
    age = age_days(F.col("article_date"), F.col("run_date"))
    return with_score(dated.withColumn("recency", recency(age, age_days(F.lit(oldest), F.col("run_date")))), settings)


def engagement_by_date(
    categorized: DataFrame, events: DataFrame, run_dates: Sequence[dt.date], k: int = 3, days: int = 7,
    settings: config.Settings = config.DEFAULT,
) -> DataFrame:
    """Per run date: how many of each client's ``k`` best pairs, and how many of
    all pairs, the client engaged with on the ``days`` UTC days after it.

    ``events`` is clean feedback. A date without pairs has counts of 0 and null rates.
    """
    scored = write_scratch(
        dated_scores(categorized, run_dates, settings).select("run_date", "client_id", "article_id", "score", "own_topic_percentile"), "scored"
    )
    within = lambda d: (F.col("day") > d) & (F.col("day") <= F.date_add(d, days))
    engaged = (
        events.where(F.col("action").isin(*config.ENGAGED_ACTIONS))
        .withColumn("day", utc_date("event_time"))
        .select("client_id", "article_id", F.explode(F.filter(_dates(run_dates), within)).alias("run_date"))
        .distinct()
    )
    keys = ["run_date", "client_id", "article_id"]
    best = Window.partitionBy("run_date", "client_id").orderBy(*best_first())
    top = scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).select(*keys)

    def counted(pairs: DataFrame, prefix: str, *more: Column) -> DataFrame:
        marked = pairs.join(engaged.withColumn("engaged", F.lit(1)), keys, "left")
        return marked.groupBy("run_date").agg(
            F.count(F.lit(1)).alias(f"{prefix}_pairs"), F.count("engaged").alias(f"{prefix}_engaged"), *more
        )

    every = scored.sparkSession.range(1).select(F.explode(_dates(run_dates)).alias("run_date"))
    joined = every.join(counted(top, "top", F.count_distinct("client_id").alias("clients")), "run_date", "left").join(counted(scored, "all"), "run_date", "left").fillna(0)
    rate = lambda prefix: F.try_divide(f"{prefix}_engaged", f"{prefix}_pairs").alias(f"{prefix}_rate")
    return joined.select(
        "run_date", "clients", "top_pairs", "top_engaged", rate("top"), "all_pairs", "all_engaged", rate("all")
    )
