"""Client feedback read as a stream, landed exactly once, with views kept
current per day.

Landing: each micro-batch is cleaned (action normalised, bad rows dropped),
deduplicated on ``event_id`` and anti-joined with the events already landed
on the same days (copies of an event are identical, so they share a day and
only those day partitions are read). New events are appended, partitioned by
day. A replayed batch finds its own events already landed and appends
nothing, so the table holds every event exactly once across restarts.

Views: after landing, each registered view recomputes only the day
partitions the batch touched, from the landed table, and overwrites those
partitions. Recomputation from the landed data makes every view idempotent
under replays, and late events simply reopen their day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from newsrank.functions.dates import utc_date
from newsrank import schemas
from newsrank.operators.feedback import normalise_feedback
from newsrank.sources.scratch import missing

# A view: (landed events of some days) -> rows of those days, with a 'day' column,
# and the day offsets of events it needs around each touched day.
DayView = tuple[Callable[[DataFrame], DataFrame], int, int]

EVENT_COLUMNS = ["event_id", "client_id", "article_id", "action", "event_time", "received_at", "channel"]


class FeedbackSink:
    """An exactly-once landed copy of the feedback stream, plus day views."""

    def __init__(self, spark: SparkSession, root: str, views: dict[str, DayView] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.views = views or {}

    @property
    def table_path(self) -> str:
        return f"{self.root}/events"

    @property
    def progress_path(self) -> str:
        return f"{self.root}/_progress"

    def view_path(self, name: str) -> str:
        return f"{self.root}/views/{name}"

    def events(self) -> DataFrame:
        """The landed events (empty before the first batch)."""
        schema = T.StructType(schemas.CLIENT_FEEDBACK.fields + [T.StructField("day", T.DateType())])
        try:
            return self.spark.read.schema(schema).parquet(self.table_path)
        except AnalysisException as error:
            if not missing(error):
                raise
            return self.spark.createDataFrame([], schema)

    def _land(self, batch: DataFrame, batch_id: int) -> None:
        fresh = (
            normalise_feedback(batch.where(F.col("event_id").isNotNull()))
            .dropDuplicates(["event_id"])
            .withColumn("day", utc_date("event_time"))
            .select(*EVENT_COLUMNS, "day")
        )
        # Days touched by this batch: a handful of values, used for static
        # partition pruning of the landed table and of the views.
        fresh = fresh.persist()
        days = [r["day"] for r in fresh.select("day").distinct().collect()]
        if not days:
            fresh.unpersist()
            return
        landed = self.events().where(F.col("day").isin(days)).select("event_id")
        new = fresh.join(landed, "event_id", "left_anti")
        new.write.mode("append").partitionBy("day").parquet(self.table_path)
        fresh.unpersist()
        for name, (view, before, after) in self.views.items():
            self._refresh_view(name, view, days, before, after)

    def _refresh_view(self, name: str, view: Callable, days: list, before: int, after: int) -> None:
        touched = sorted({d + _days(k) for d in days for k in range(-after, before + 1)})
        needed = sorted({d + _days(k) for d in touched for k in range(-before, after + 1)})
        source = self.events().where(F.col("day").isin(needed))
        rows = view(source).where(F.col("day").isin(touched))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(self.view_path(name))
        )

    def start(self, feed: DataFrame, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        writer = feed.writeStream.foreachBatch(self._land).option("checkpointLocation", self.progress_path)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 second")
        return writer.start()

    def view(self, name: str) -> DataFrame:
        try:
            return self.spark.read.parquet(self.view_path(name))
        except AnalysisException as error:
            if not missing(error):
                raise
            return self.views[name][0](self.events())  # no event yet: the view's columns without rows


def _days(n: int) -> dt.timedelta:
    return dt.timedelta(days=n)
