"""The article change feed, applied to the article table as a stream.

Each micro-batch keeps, per article, its winning change (latest event time,
ties by larger update id) and appends those winners to a change log. The
merged table is the base articles plus the log, resolved by the same rule,
so:

* a late, older change never overwrites a newer one, whatever the arrival order;
* a redelivered update changes nothing;
* a micro-batch replayed after a stop only re-appends the same winners, which
  resolve to the same rows. The log is append-only and nothing is deleted,
  and progress is kept in the query's checkpoint, so a restarted stream
  resumes where it stopped.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from newsrank.sources.scratch import missing, write_scratch

ARTICLE_FIELDS = ["url", "start_date", "end_date", "title", "body"]

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.StringType()),
        T.StructField("version_time", T.TimestampType()),
        T.StructField("update_id", T.LongType()),
        T.StructField("op", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in ARTICLE_FIELDS]
)


def normalise_changes(updates: DataFrame) -> DataFrame:
    """Trim and lower-case ``op``; keep upserts and deletes."""
    return updates.withColumn("op", F.lower(F.trim("op"))).where(F.col("op").isin("upsert", "delete"))


def winning_changes(updates: DataFrame) -> DataFrame:
    """Per article, the change with the latest event time (ties: larger
    update id). Redelivered copies share an update id and are dropped first."""
    changes = normalise_changes(updates).dropDuplicates(["update_id"])
    packed = F.struct(
        F.col("event_time").alias("version_time"),
        F.col("update_id"),
        F.col("op"),
        *[F.col(c) for c in ARTICLE_FIELDS],
    )
    return changes.groupBy("article_id").agg(F.max(packed).alias("w")).select(
        "article_id", "w.version_time", "w.update_id", "w.op", *[f"w.{c}" for c in ARTICLE_FIELDS]
    )


def resolve(base_articles: DataFrame, changes: DataFrame) -> DataFrame:
    """The article table after ``changes``: one row per remaining article with
    its fields and ``version_time`` (null for articles never changed).

    Only articles named in ``changes`` are resolved (an aggregate over their
    base row and their logged winners); every other article passes through
    an anti-join, so the bodies of unchanged articles are never aggregated.
    """
    # Written, so that the planner knows its size in bytes and broadcasts it only if that is small.
    ids = write_scratch(changes.select("article_id").distinct(), "changed-ids")
    untouched = base_articles.join(ids, "article_id", "left_anti").select(
        "article_id", *ARTICLE_FIELDS, F.lit(None).cast("timestamp").alias("version_time")
    )
    base = base_articles.join(ids, "article_id", "left_semi").select(
        "article_id",
        F.lit(None).cast("timestamp").alias("version_time"),
        F.lit(None).cast("long").alias("update_id"),
        F.lit("base").alias("op"),
        *ARTICLE_FIELDS,
    )
    packed = F.struct("version_time", "update_id", "op", *ARTICLE_FIELDS)
    latest = base.unionByName(changes.select(base.columns)).groupBy("article_id").agg(F.max(packed).alias("w"))
    touched = latest.where(F.col("w.op") != "delete").select(
        "article_id", *[f"w.{c}" for c in ARTICLE_FIELDS], "w.version_time"
    )
    return untouched.unionByName(touched)


class ArticleChangeLog:
    """The change log of one article table, fed by a streaming query."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def progress_path(self) -> str:
        return f"{self.root}/_progress"

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        winners = winning_changes(batch).select(CHANGE_SCHEMA.fieldNames())
        winners.write.mode("errorifexists").parquet(f"{self.log_path}/b{batch_id:08d}-{uuid.uuid4().hex[:8]}")

    def start(self, feed: DataFrame, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        """Start applying a streaming DataFrame of ``article_updates`` rows."""
        writer = feed.writeStream.foreachBatch(self._append).option("checkpointLocation", self.progress_path)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 second")
        return writer.start()

    def changes(self) -> DataFrame:
        """Every logged winner (possibly repeated by replays; harmless)."""
        try:
            return self.spark.read.schema(CHANGE_SCHEMA).option("recursiveFileLookup", "true").parquet(self.log_path)
        except AnalysisException as error:
            if not missing(error):
                raise
            return self.spark.createDataFrame([], CHANGE_SCHEMA)

    def changed_ids(self) -> DataFrame:
        return self.changes().select("article_id").distinct()

    def merged(self, base_articles: DataFrame) -> DataFrame:
        return resolve(base_articles, self.changes())
