"""Editor judgements read as a stream, with each pair's consensus kept current.

Pairs are dealt over ``parts`` by a hash. Each micro-batch adds its distinct
judgements to the log and recomputes the consensus of the parts it touches
from that log. A late or repeated judgement, or a batch replayed after a stop,
therefore gives the same consensus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsrank.operators.editors import editor_label_consensus
from newsrank.schemas import PAIR_LABELS
from newsrank.sources.scratch import read_or_empty


class LabelConsensus:
    """The judgement log and the consensus table below ``root``."""

    def __init__(self, spark: SparkSession, root: str, parts: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parts = parts

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn("part", F.pmod(F.xxhash64("client_id", "article_id"), F.lit(self.parts)).cast("int"))

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        log = f"{self.root}/judgements"
        fresh = self._with_part(batch.distinct())
        touched = [r.part for r in fresh.select("part").distinct().collect()]  # at most self.parts numbers
        if not touched:
            return
        fresh.write.mode("append").partitionBy("part").parquet(log)
        judged = self.spark.read.schema(fresh.schema).parquet(log).where(F.col("part").isin(touched))
        consensus = self._with_part(editor_label_consensus(judged.select(*PAIR_LABELS.fieldNames())))
        writer = consensus.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("part").parquet(f"{self.root}/consensus")

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Apply all judgements that ``feed`` now holds, from the stored progress on."""
        writer = feed.writeStream.foreachBatch(self._apply).option("checkpointLocation", f"{self.root}/_progress")
        return writer.trigger(availableNow=True).start()

    def consensus(self) -> DataFrame:
        """One row per judged pair; empty before the first judgement."""
        empty = editor_label_consensus(self.spark.createDataFrame([], PAIR_LABELS))
        return read_or_empty(self.spark, f"{self.root}/consensus", empty.schema).select(*empty.columns)
