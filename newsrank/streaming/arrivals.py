"""Hourly article changes per news source, from the change feed read as a stream."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsrank.functions.dates import utc_date
from newsrank.functions.text import url_source
from newsrank.sources.scratch import missing, write_scratch
from newsrank.sources.store import StageStore
from newsrank.streaming.articles import normalise_changes
from newsrank.streaming.keyed import upsert

KEYS = ["source", "window_start"]


def on_time_changes(updates: DataFrame, max_delay: str = "2 hours") -> DataFrame:
    """One row per upsert that arrived at most ``max_delay`` after its event time.

    Only the row's own two times decide, so the order in which files are read
    never drops a change.
    """
    kept = normalise_changes(updates).where(
        (F.col("op") == "upsert") & (F.col("arrived_at") <= F.col("event_time") + F.expr(f"INTERVAL {max_delay}"))
    )
    return (
        kept.dropDuplicates(["update_id"])
        .withColumn("source", url_source("url"))
        .where(F.col("source").isNotNull())
        .select("update_id", "source", "article_id", F.date_trunc("hour", "event_time").alias("window_start"))
        .withColumn("day", utc_date("window_start"))
    )


def hourly_counts(changes: DataFrame) -> DataFrame:
    """Changes and distinct articles per source and UTC hour."""
    per_article = changes.groupBy(*KEYS, "article_id").agg(F.count(F.lit(1)).alias("n"))
    return per_article.groupBy(*KEYS).agg(F.sum("n").alias("updates"), F.count(F.lit(1)).alias("articles")).select(
        "source", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 hour")).alias("window_end"), "updates", "articles"
    )


def start_hourly_source_arrivals(
    updates: DataFrame, store: StageStore, progress_path: str, name: str = "source_arrivals_hourly"
) -> StreamingQuery:
    """Land the on-time changes of each micro-batch once, by day, and count the
    hours of the touched days anew into the keyed table ``name`` of ``store``."""
    landed_path = f"{store.root}/{name}-changes"

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = write_scratch(on_time_changes(batch), "arrivals")
        days = [r.day for r in fresh.select("day").distinct().collect()]
        if not days:
            return
        try:
            before = store.spark.read.schema(fresh.schema).parquet(landed_path).where(F.col("day").isin(days))
            fresh = fresh.join(before.select("update_id"), "update_id", "left_anti")
        except AnalysisException as error:
            if not missing(error):
                raise
        fresh.write.mode("append").partitionBy("day").parquet(landed_path)
        landed = store.spark.read.schema(fresh.schema).parquet(landed_path)
        upsert(store, name, hourly_counts(landed.where(F.col("day").isin(days))), KEYS)

    return (
        updates.writeStream.foreachBatch(apply)
        .option("checkpointLocation", progress_path)
        .trigger(availableNow=True)
        .start()
    )
