"""Stage tables with all-or-nothing replacement.

Each write of a stage goes to a new version folder ``<root>/<name>/v-<id>``.
Only after Spark has committed every file of that folder is one row appended
to the commit log ``<root>/_commits``. Readers resolve a name through the log,
so a write that stopped part-way is never seen, never appended to, and is
simply rebuilt by the next run. Replacing a table is committing a newer
version; earlier rows can never leak into the new one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsrank.operators.stats import merged_statistics, partial_statistics
from newsrank.sources.scratch import missing

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("parts", T.ArrayType(T.StringType())),
    ]
)


class StageStore:
    """A folder of versioned Parquet tables with a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def version_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v-{version}"

    def stats_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/stats-{version}"

    def commits(self) -> DataFrame:
        """The commit log; empty when nothing was committed yet."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        except AnalysisException as error:
            if not missing(error):
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def _latest(self, name: str, run_id: str | None = None):
        log = self.commits().where(F.col("table_name") == name)
        if run_id is not None:
            log = log.where(F.col("run_id") == run_id)
        return log.orderBy(F.col("committed_at").desc(), F.col("version").desc()).first()

    def latest_version(self, name: str, run_id: str | None = None) -> str:
        """The id of the committed version of ``name``, unique among all tables."""
        return self._latest(name, run_id)["version"]

    def has(self, name: str, run_id: str | None = None) -> bool:
        """Whether a complete version of ``name`` (of ``run_id``) exists."""
        return self._latest(name, run_id) is not None

    def paths(self, name: str, run_id: str | None = None) -> list[str]:
        """The part folders of the committed version of ``name``."""
        row = self._latest(name, run_id)
        if row is None:
            raise KeyError(f"no committed version of {name}")
        return [self.version_path(name, v) for v in (row["parts"] or [row["version"]])]

    def read(self, name: str, run_id: str | None = None) -> DataFrame:
        return self.spark.read.parquet(*self.paths(name, run_id))

    def commit(self, name: str, version: str, run_id: str | None, rows: int, parts: list[str]) -> None:
        entry = self.spark.createDataFrame(
            [(name, version, run_id, rows, dt.datetime.now(dt.timezone.utc), parts)], COMMIT_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self.commits_path)

    @staticmethod
    def _new_version() -> str:
        return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def append(self, df: DataFrame, name: str, run_id: str | None = None) -> DataFrame:
        """Add ``df`` as one more part of ``name`` without rewriting the
        existing parts; the new version lists the old parts and the new one. If
        the table has statistics, those of the new part are stored beside them."""
        version = self._new_version()
        df.write.mode("errorifexists").format("parquet").save(self.version_path(name, version))
        added = self.spark.read.parquet(self.version_path(name, version)).count()
        old = self._latest(name)
        parts = (old["parts"] or [old["version"]]) if old is not None else []
        if parts and self._has_statistics(name, parts[0]):
            self._write_statistics(self.spark.read.schema(df.schema).parquet(self.version_path(name, version)), name, version)
        rows = (old["rows"] if old is not None else 0) + added
        self.commit(name, version, run_id, rows, list(parts) + [version])
        return self.read(name)

    def write(
        self,
        df: DataFrame,
        name: str,
        run_id: str | None = None,
        partition_by: list[str] | None = None,
        with_stats: bool = False,
    ) -> DataFrame:
        """Write ``df`` as a new version of ``name``, commit it and return
        the committed table read back."""
        version = self._new_version()
        path = self.version_path(name, version)
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        written = self.spark.read.schema(df.schema).parquet(path)
        rows = written.count()
        if with_stats:
            self._write_statistics(written, name, version)
        self.commit(name, version, run_id, rows, [version])
        return written

    def _write_statistics(self, df: DataFrame, name: str, version: str) -> None:
        partial_statistics(df).write.mode("errorifexists").parquet(self.stats_path(name, version))

    def _has_statistics(self, name: str, version: str) -> bool:
        try:
            self.spark.read.parquet(self.stats_path(name, version))
        except AnalysisException as error:
            if not missing(error):
                raise
            return False
        return True

    def statistics(self, name: str, run_id: str | None = None) -> DataFrame:
        """The column statistics of the committed version, merged from those
        stored with its parts; the table itself isn't read."""
        row = self._latest(name, run_id)
        if row is None:
            raise KeyError(f"no committed version of {name}")
        parts = row["parts"] or [row["version"]]
        return merged_statistics(self.spark.read.parquet(*[self.stats_path(name, part) for part in parts]))
