"""Cleaning of the raw inputs: drop null keys, one row per key, derived fields.

Repeated keys are resolved with an aggregate (``min`` of a struct), which Spark
pre-aggregates on the map side, so a key repeated many times never reaches a
reducer as one large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank import config
from newsrank.functions.dates import parse_compact_date
from newsrank.functions.text import normalize_company_name, url_source

COMPANY_ORDER = ["client_name", "subsector", "industry_division", "industry_group", "industry_class"]
ARTICLE_ORDER = ["url", "start_date", "end_date", "title", "body"]


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row that sorts first by ``order`` ascending, nulls first.

    Strings compare by their UTF-8 bytes. Rows equal on every order column are
    interchangeable, so the result does not depend on partitioning.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest]).alias("_row")
    first = df.groupBy(*keys).agg(F.min(packed).alias("_row"))
    return first.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in df.columns if c not in keys])


def clean_companies(companies: DataFrame, legal_forms=config.LEGAL_FORMS) -> DataFrame:
    """One row per client_id with ``match_name``, the name normalised for matching."""
    kept = first_row_per_key(companies.where(F.col("client_id").isNotNull()), ["client_id"], COMPANY_ORDER)
    return kept.select(
        "client_id",
        "client_name",
        normalize_company_name("client_name", legal_forms).alias("match_name"),
        "subsector",
        "industry_division",
        "industry_group",
        "industry_class",
    )


def clean_articles(news_articles: DataFrame) -> DataFrame:
    """One row per article_id with coerced text, its source and its date.

    Ids compare exactly (no trimming or case folding). ``title_text`` and
    ``body_text`` replace null text with ''.
    """
    kept = first_row_per_key(
        news_articles.where(F.col("article_id").isNotNull()), ["article_id"], ARTICLE_ORDER
    )
    return kept.select(
        "article_id",
        "url",
        "start_date",
        "end_date",
        "title",
        "body",
        F.coalesce("title", F.lit("")).alias("title_text"),
        F.coalesce("body", F.lit("")).alias("body_text"),
        url_source("url").alias("source"),
        parse_compact_date("end_date").alias("article_date"),
    )


def distinct_links(client_news: DataFrame) -> DataFrame:
    """Non-null, distinct candidate links."""
    return client_news.where(
        F.col("client_id").isNotNull() & F.col("article_id").isNotNull()
    ).select("client_id", "article_id").distinct()


def clean_links(client_news: DataFrame, companies: DataFrame, news_articles: DataFrame) -> DataFrame:
    """Distinct links whose client and article both exist (exact comparison)."""
    clients = companies.where(F.col("client_id").isNotNull()).select("client_id")
    articles = news_articles.where(F.col("article_id").isNotNull()).select("article_id")
    return (
        distinct_links(client_news)
        .join(articles, "article_id", "left_semi")
        .join(clients, "client_id", "left_semi")
        .select("client_id", "article_id")
    )


def orphan_links(client_news: DataFrame, companies: DataFrame, news_articles: DataFrame) -> DataFrame:
    """Distinct raw links that cannot become pairs, with the first reason that
    applies: ``null_key``, ``unknown_client`` or ``unknown_article``."""
    clients = companies.where(F.col("client_id").isNotNull()).select("client_id").distinct()
    articles = news_articles.where(F.col("article_id").isNotNull()).select("article_id").distinct()
    raw = client_news.select("client_id", "article_id").distinct()
    flagged = raw.join(
        clients.withColumn("_client_known", F.lit(True)), "client_id", "left"
    ).join(articles.withColumn("_article_known", F.lit(True)), "article_id", "left")
    reason = (
        F.when(F.col("client_id").isNull() | F.col("article_id").isNull(), "null_key")
        .when(F.col("_client_known").isNull(), "unknown_client")
        .when(F.col("_article_known").isNull(), "unknown_article")
    )
    return flagged.select("client_id", "article_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
