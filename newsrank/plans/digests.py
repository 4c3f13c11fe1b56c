"""Daily digests: each client's best articles that it has neither been sent nor reacted to.

The signals of the pairs don't depend on the day, except for recency, so they
are stored once and only dated anew. A day's digest is one partition of the
stored digests; running a day again replaces that partition alone, from the
digests of the days before it, and so gives the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsrank import config
from newsrank.functions.dates import parse_compact_date
from newsrank.operators.scoring import top_pairs
from newsrank.operators.signals import age_days, pair_signals, recency
from newsrank.sources.scratch import read_or_empty, write_scratch

DIGEST = "client_id long, position int, article_id string, category string, score double, digest_date date"


class ClientDigests:
    """The digests stored below ``root``."""

    def __init__(self, spark: SparkSession, root: str, categorized: DataFrame, events: DataFrame, settings: config.Settings = config.DEFAULT):
        """``categorized`` are categorised pairs and ``events`` clean feedback."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.settings = settings
        self.signals = write_scratch(pair_signals(categorized, settings.as_of, settings), "pair-signals")
        self.oldest = categorized.agg(F.min(parse_compact_date("end_date"))).head()[0]
        reacted = events.groupBy("client_id", "article_id").agg(F.min("event_time").alias("reacted_at"))
        self.reacted = write_scratch(reacted, "reacted")

    def sent(self) -> DataFrame:
        """One row per article sent."""
        stored = read_or_empty(self.spark, f"{self.root}/digests", StructType.fromDDL(DIGEST))
        return stored.select("digest_date", "client_id", "position", "article_id", "category", "score")

    def run(self, day: dt.date, k: int = 3) -> None:
        """Store the digest of ``day``: up to ``k`` articles a client, best first."""
        before = self.sent().where(F.col("digest_date") < F.lit(day)).select("client_id", "article_id")
        midnight = F.timestamp_micros(F.unix_date(F.lit(day)).cast("long") * 86_400_000_000)
        known = self.reacted.where(F.col("reacted_at") < midnight).select("client_id", "article_id")
        new = self.signals.join(before.union(known), ["client_id", "article_id"], "left_anti")
        oldest = None if self.oldest is None else (day - self.oldest).days
        dated = new.withColumn("recency", recency(age_days(F.col("article_date"), day), oldest))
        digest = top_pairs(dated, k, self.settings).select("client_id", F.col("rank").cast("int").alias("position"), "article_id", "category", "score")
        digest.write.mode("overwrite").parquet(f"{self.root}/digests/digest_date={day.isoformat()}")
