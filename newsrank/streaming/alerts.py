"""Alerts for clients named in new or changed articles.

Names are searched in each change as it streams in. Spark's keyed state drops
redelivered changes and holds, for every client and article, the first change
that named the client and how many did. Both only ever move one way (an earlier
change, a higher number), so each micro-batch just adds the alerts that it
moved, and reading takes the furthest of each. Neither the order of the feed nor
a batch that is written twice changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from newsrank.operators.name_search import name_hits, searched_names
from newsrank.sources.scratch import read_or_empty, write_scratch
from newsrank.streaming.articles import normalise_changes

MOVED = "client_id long, article_id string, first struct<alerted_at: timestamp, update_id: long>, updates long"


def naming_changes(updates: DataFrame, companies: DataFrame) -> DataFrame:
    """(client_id, article_id, update_id, arrived_at) of every upsert whose
    title or body names a client of ``companies``."""
    names = write_scratch(searched_names(companies), "searched-names")
    changes = normalise_changes(updates).where(F.col("op") == "upsert").select("article_id", "update_id", "arrived_at", "title", "body")
    found = name_hits(changes, names, {"title": "title", "body": "body"})
    return found.join(names, "name").select("client_id", "article_id", "update_id", "arrived_at")


class ClientAlerts:
    """The alerts below ``root``, with the progress and state of the query that makes them.

    Clients are those of ``companies`` when the query starts; changes that were
    read before aren't searched again for clients that come later.
    """

    def __init__(self, spark: SparkSession, root: str, companies: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.companies = companies

    def _add(self, moved: DataFrame, batch_id: int) -> None:
        moved.write.mode("overwrite").parquet(f"{self.root}/alerts/batch={batch_id}")

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Search all changes that ``feed`` now holds, from the stored progress on."""
        found = naming_changes(feed, self.companies).dropDuplicates(["client_id", "update_id"])
        first = F.struct(F.col("arrived_at").alias("alerted_at"), "update_id")
        moved = found.groupBy("client_id", "article_id").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("updates"))
        writer = moved.writeStream.outputMode("update").foreachBatch(self._add)
        return writer.option("checkpointLocation", f"{self.root}/_progress").trigger(availableNow=True).start()

    def alerts(self) -> DataFrame:
        """One row per client and article that named it in some change."""
        moved = read_or_empty(self.spark, f"{self.root}/alerts", StructType.fromDDL(MOVED))
        furthest = moved.groupBy("client_id", "article_id").agg(F.min("first").alias("first"), F.max("updates").alias("updates"))
        return furthest.select("client_id", "article_id", "first.alerted_at", "first.update_id", "updates")
