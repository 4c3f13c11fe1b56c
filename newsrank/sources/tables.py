"""Input tables, read with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from newsrank import schemas


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared schema of ``name``."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Inputs:
    """The raw inputs of a run, read lazily from one folder.

    Any attribute may be replaced by another DataFrame of the same schema
    (for example the article table after a change feed was applied).
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None, **tables: DataFrame):
        self.spark = spark
        self.data_dir = data_dir
        for name, df in tables.items():
            setattr(self, name, df)

    def _read(self, name: str) -> DataFrame:
        if self.data_dir is None:
            raise ValueError(f"no folder given and no DataFrame for {name}")
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def companies(self) -> DataFrame:
        return self._read("companies")

    @cached_property
    def news_articles(self) -> DataFrame:
        return self._read("news_articles")

    @cached_property
    def client_news(self) -> DataFrame:
        return self._read("client_news")

    @cached_property
    def topic_lexicon(self) -> DataFrame:
        return self._read("topic_lexicon")

    @cached_property
    def article_updates(self) -> DataFrame:
        return self._read("article_updates")

    @cached_property
    def pair_labels(self) -> DataFrame:
        return self._read("pair_labels")

    @cached_property
    def client_feedback(self) -> DataFrame:
        return self._read("client_feedback")

    @cached_property
    def wire_articles(self) -> DataFrame:
        return self._read("wire_articles")

    def replace(self, **tables: DataFrame) -> "Inputs":
        """A copy with some tables swapped for other DataFrames."""
        out = Inputs(self.spark, self.data_dir)
        for name in schemas.INPUTS:
            if name in tables:
                setattr(out, name, tables[name])
            elif name in self.__dict__:
                setattr(out, name, self.__dict__[name])
        return out
