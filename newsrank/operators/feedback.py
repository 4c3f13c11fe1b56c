"""Client feedback: cleaning and engagement with delivered articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.functions.dates import utc_date
from newsrank import config
from newsrank.operators.clean import first_row_per_key

# Output column counting each action.
ACTION_COUNT_NAMES = {"open": "opens", "save": "saves", "share": "shares", "dismiss": "dismisses"}

FEEDBACK_ORDER = ["received_at", "client_id", "article_id", "action", "event_time", "channel"]


def normalise_feedback(events: DataFrame) -> DataFrame:
    """Trim and lower-case the action; drop unknown actions and null articles."""
    return events.withColumn("action", F.lower(F.trim("action"))).where(
        F.col("action").isin(*config.FEEDBACK_ACTIONS) & F.col("article_id").isNotNull()
    )


def clean_feedback(client_feedback: DataFrame) -> DataFrame:
    """One row per event_id (the earliest received copy), action normalised,
    unknown actions and null articles dropped."""
    first = first_row_per_key(client_feedback.where(F.col("event_id").isNotNull()), ["event_id"], FEEDBACK_ORDER)
    return normalise_feedback(first).select(
        "event_id", "client_id", "article_id", "action", "event_time", "received_at", "channel"
    )


def feedback_by_category(events: DataFrame, deliverable: DataFrame) -> DataFrame:
    """Events on recommended pairs, per (category, action): events and clients."""
    joined = events.join(deliverable.select("client_id", "article_id", "category"), ["client_id", "article_id"])
    return joined.groupBy("category", "action").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("client_id").alias("clients")
    )


def top_engagement_rate(events: DataFrame, top: DataFrame) -> DataFrame:
    """Per client of ``top`` (its best pairs): top pairs, those opened/saved/shared, and the rate."""
    top = top.select("client_id", "article_id")
    engaged = (
        events.where(F.col("action").isin(*config.ENGAGED_ACTIONS))
        .select("client_id", "article_id")
        .distinct()
        .withColumn("_engaged", F.lit(1))
    )
    per = top.join(engaged, ["client_id", "article_id"], "left").groupBy("client_id").agg(
        F.count(F.lit(1)).alias("top_pairs"), F.count("_engaged").alias("engaged_pairs")
    )
    return per.withColumn("rate", F.col("engaged_pairs") / F.col("top_pairs"))


def source_engagement(events: DataFrame, sources: DataFrame) -> DataFrame:
    """Events per (source of the article, action): events, clients, articles."""
    joined = events.join(sources.where(F.col("source").isNotNull()), "article_id")
    return joined.groupBy("source", "action").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("client_id").alias("clients"),
        F.count_distinct("article_id").alias("articles"),
    )


def late_feedback_audit(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC event day: events, events logged more than an hour late, worst delay."""
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    return (
        events.withColumn("_delay", delay)
        .groupBy(utc_date("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("_delay") > late_after_seconds * 1_000_000, 1)).alias("late_events"),
            F.floor(F.max("_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
        )
    )


def daily_action_counts(events: DataFrame) -> DataFrame:
    """Per client and UTC day: counts of each action and their sum."""
    return events.groupBy("client_id", utc_date("event_time").alias("day")).agg(
        *[F.count(F.when(F.col("action") == a, 1)).alias(ACTION_COUNT_NAMES[a]) for a in config.FEEDBACK_ACTIONS],
        F.count(F.lit(1)).alias("events"),
    )
