"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsrank.session import scratch_folder

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def missing(error: AnalysisException) -> bool:
    """Whether a table could not be read because nothing has written it yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not missing(error):
            raise
        return spark.createDataFrame([], schema)


def write_scratch(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below ``spark.checkpoint.dir`` and read back.

    Cuts the lineage, so a lost executor costs at most one stage. The shuffle
    files that made the table are no longer needed and freed at once.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, name)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)
