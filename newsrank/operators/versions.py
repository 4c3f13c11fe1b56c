"""The versions that each article has had, from the article table and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsrank.streaming.articles import ARTICLE_FIELDS, normalise_changes


def article_version_history(articles: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per version of an article with the time it was valid.

    The first version is the row of ``articles`` (clean_articles), without a
    start; every upsert begins one, and the next upsert or delete ends it. Of
    changes at the same event time only that with the largest update id counts.
    The texts join after the versions are numbered, so windows sort keys only.
    """
    base = articles.select("article_id", F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("long").alias("update_id"), F.lit("upsert").alias("op"))
    changes = normalise_changes(updates)
    last = changes.groupBy("article_id", F.col("event_time").alias("valid_from")).agg(F.max(F.struct("update_id", "op")).alias("_c"))
    steps = base.unionByName(last.select("article_id", "valid_from", "_c.update_id", "_c.op"))
    in_time = Window.partitionBy("article_id").orderBy(F.col("valid_from").asc_nulls_first())
    ended = steps.withColumn("valid_to", F.lead("valid_from").over(in_time)).where(F.col("op") == "upsert")
    versions = ended.withColumn("version", F.row_number().over(in_time))
    texts = articles.select("article_id", F.lit(None).cast("long").alias("update_id"), *ARTICLE_FIELDS)
    texts = texts.unionByName(changes.dropDuplicates(["update_id"]).select(*texts.columns))
    texts = texts.toDF("_article", "_update", *ARTICLE_FIELDS)
    same = (F.col("article_id") == F.col("_article")) & F.col("update_id").eqNullSafe(F.col("_update"))
    return versions.join(texts, same).select("article_id", "version", "valid_from", "valid_to", *ARTICLE_FIELDS)
