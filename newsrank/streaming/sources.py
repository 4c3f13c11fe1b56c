"""Streaming reads of input tables and a helper to run a query to the end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newsrank import schemas


def table_glob(data_dir: str, name: str) -> str:
    """A path matching ``<data_dir>/<name>.parquet`` whether it is one file or
    a folder of files (the file stream source needs a folder or a glob)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def stream_input(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read an input table as a stream of new files, with its declared schema."""
    reader = spark.readStream.schema(schemas.INPUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with ``availableNow`` has processed all
    input; re-raise its failure if it stopped with one."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
