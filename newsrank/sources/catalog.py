"""Stage tables under their names in the session's catalog, for SQL users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish(df: DataFrame, name: str, folder: str) -> None:
    """Write ``df`` to a new place below ``folder`` and let table ``name`` be
    that data, replacing an older table whole. Table and column statistics are
    collected for the optimizer."""
    spark = df.sparkSession
    df.write.mode("overwrite").option("path", f"{folder.rstrip('/')}/{name}").saveAsTable(name)
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")


def table_sizes(spark: SparkSession, names: list[str]) -> DataFrame:
    """Columns, rows and distinct clients of each published table, read by name."""
    def one(name: str) -> DataFrame:
        table = spark.table(name)
        return table.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("client_id").alias("clients")).select(
            F.lit(name).alias("table_name"), F.lit(len(table.columns)).alias("column_count"), "row_count", "clients"
        )

    return reduce(DataFrame.unionByName, map(one, names))
