"""Table and column statistics that can be added up.

Statistics of a part of a table are one row with a struct for each column:
values, smallest, largest, and a sketch of the distinct ones. Rows of several
parts merge into one, so an append only reads what it adds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ORDERED = (T.NumericType, T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)
#: 2**13 registers: 1% error, at most 8 kB a column.
SKETCH_BITS = 13
ROWS = "row_count"


def partial_statistics(df: DataFrame) -> DataFrame:
    """One row of statistics, from one pass over ``df``."""

    def of(field: T.StructField) -> Column:
        c = F.col(f"`{field.name}`")
        value = c if isinstance(field.dataType, _ORDERED) else F.lit(None).cast("string")
        distinct = F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), SKETCH_BITS)
        parts = F.count(c).alias("n"), F.min(value).alias("low"), F.max(value).alias("high"), distinct.alias("distinct")
        return F.struct(*parts).alias(field.name)

    return df.agg(F.struct(F.count(F.lit(1)).alias("n")).alias(ROWS), F.struct(*map(of, df.schema.fields)).alias("columns"))


def merged_statistics(parts: DataFrame) -> DataFrame:
    """One row per column of a table whose parts have the statistics ``parts``:
    row_count, null_count, min_value and max_value (cast to string; strings by
    UTF-8 bytes, numbers numerically, dates in time order) and distinct_estimate."""

    def of(name: str) -> Column:
        c = F.col(f"columns.`{name}`")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.coalesce(F.sum(f"{ROWS}.n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(f"{ROWS}.n") - F.sum(c["n"]), F.lit(0)).alias("null_count"),
            F.min(c["low"]).cast("string").alias("min_value"),
            F.max(c["high"]).cast("string").alias("max_value"),
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c["distinct"])), F.lit(0)).alias("distinct_estimate"),
        )

    one = parts.agg(F.array(*map(of, parts.schema["columns"].dataType.names)).alias("columns"))
    return one.select(F.explode("columns").alias("c")).select("c.*")


def column_statistics(df: DataFrame) -> DataFrame:
    """``merged_statistics`` of a whole table."""
    return merged_statistics(partial_statistics(df))
