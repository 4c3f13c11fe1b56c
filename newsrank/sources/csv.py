"""CSV at the edges: export deliverables and read CSV inputs.

Fields holding commas, quotes or newlines are quoted with doubled inner
quotes; nothing is trimmed; an empty string stays distinct from null (empty
strings are written as ``""``, nulls as nothing). Files are read back with an
explicit schema and multi-line records enabled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV files with a header line into a new folder.
    ``single_file`` coalesces to one file (only for small deliverables)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**_COMMON, emptyValue='""', nullValue="").csv(path)


# Marks a quoted empty field while reading, so it can become '' rather than null.
_EMPTY = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Read CSV files written by ``export_csv`` (or any quoted CSV with a
    header): an unquoted empty field is null, a quoted one ``""`` is ''."""
    raw = spark.read.schema(schema).options(**_COMMON, multiLine="true", emptyValue=_EMPTY, nullValue="", **options).csv(path)
    strings = {
        f.name: F.when(F.col(f"`{f.name}`") == _EMPTY, F.lit("")).otherwise(F.col(f"`{f.name}`"))
        for f in schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return raw.withColumns(strings) if strings else raw


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """``read_csv`` for files of other writers: columns are found by their names
    in the header, in whatever order they stand; columns outside ``schema`` are
    left out.

    All files of a folder must have the same header; one that differs stops the
    read, as does a column that ``schema`` names and the files lack. Quoted line
    breaks keep a file from being split, so a large input should be many files.
    """
    header = spark.read.options(**_COMMON, multiLine="true").csv(path).columns
    declared = {f.name: f for f in schema.fields}
    if lacking := sorted(set(declared) - set(header)):
        raise ValueError(f"{path} has no column {', '.join(lacking)}")
    found = T.StructType([declared.get(name, T.StructField(name, T.StringType())) for name in header])
    return read_csv(spark, path, found, enforceSchema="false", mode="FAILFAST").select(*declared)
