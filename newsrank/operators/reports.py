"""Reports over the categorised and ranked pairs.

All are aggregates that Spark pre-combines map-side, so a client or source
holding a large share of the pairs never becomes one large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsrank import config
from newsrank.functions.dates import monday_of, parse_compact_date


def kept(categorized: DataFrame) -> DataFrame:
    """Pairs that can be recommended (category other than 'Descartable')."""
    return categorized.where(F.col("category") != config.DISCARDED)


def client_topic_mix(categorized: DataFrame) -> DataFrame:
    """Per client and category of its kept pairs: pairs and share of the client's kept pairs."""
    per = kept(categorized).groupBy("client_id", "category").agg(F.count(F.lit(1)).alias("pairs"))
    # At most one row per category within a client: a small window.
    total = F.sum("pairs").over(Window.partitionBy("client_id"))
    return per.withColumn("share", F.col("pairs") / total)


def subsector_weekly_topics(categorized: DataFrame, companies: DataFrame) -> DataFrame:
    """Kept, dated pairs per (client subsector, week starting Monday, category)."""
    dated = kept(categorized).withColumn("article_date", parse_compact_date("end_date")).where(
        F.col("article_date").isNotNull()
    )
    with_sector = dated.join(companies.select("client_id", "subsector"), "client_id")
    return with_sector.groupBy(
        "subsector", monday_of("article_date").alias("week_start"), "category"
    ).agg(F.count(F.lit(1)).alias("pairs"), F.count_distinct("article_id").alias("articles"))


def source_topic_profile(categorized: DataFrame) -> DataFrame:
    """Distinct linked articles per (source, dominant topic); null sources left out."""
    articles = categorized.where(F.col("source").isNotNull()).select("article_id", "source", "topic").distinct()
    return articles.groupBy("source", "topic").agg(F.count(F.lit(1)).alias("articles"))


def uncovered_clients(companies: DataFrame, categorized: DataFrame) -> DataFrame:
    """Clients without any kept pair: 'no_links' or 'all_discarded'."""
    covered = kept(categorized).select("client_id").distinct()
    linked = categorized.select("client_id").distinct().withColumn("_linked", F.lit(True))
    return (
        companies.select("client_id", "client_name")
        .join(covered, "client_id", "left_anti")
        .join(linked, "client_id", "left")
        .select(
            "client_id",
            "client_name",
            F.when(F.col("_linked").isNull(), "no_links").otherwise("all_discarded").alias("reason"),
        )
    )


def article_reach(categorized: DataFrame) -> DataFrame:
    """Per linked article: linked clients, and how many it concerns directly or by sector."""
    return categorized.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("linked_clients"),
        F.count(F.when(F.col("participation") == config.CLIENT, 1)).alias("client_hits"),
        F.count(F.when(F.col("participation") == config.SECTOR, 1)).alias("sector_hits"),
    )


def label_audit_sample(
    categorized: DataFrame,
    participation: str,
    topic: str,
    category: str,
    limit: int = 100,
    settings: config.Settings = config.DEFAULT,
) -> DataFrame:
    """The first ``limit`` pairs (by client, article) with the given labels."""
    chosen = categorized.where(
        (F.col("participation") == participation) & (F.col("topic") == topic) & (F.col("category") == category)
    )
    return (
        chosen.orderBy("client_id", "article_id")
        .limit(limit)
        .select(
            "client_id",
            "client_name",
            "article_id",
            "title",
            "participation",
            "topic",
            "category",
            *[f"{t.key}_index" for t in settings.topics],
        )
    )


def label_distribution(categorized: DataFrame) -> DataFrame:
    """Pairs and distinct clients per (participation, topic, category)."""
    return categorized.groupBy("participation", "topic", "category").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("client_id").alias("clients")
    )


def client_coverage(categorized: DataFrame, companies: DataFrame) -> DataFrame:
    """One row: clients with a kept pair, and all clients of the master."""
    spark = categorized.sparkSession
    covered = kept(categorized).agg(F.count_distinct("client_id")).first()[0]
    total = companies.agg(F.count_distinct("client_id")).first()[0]
    return spark.createDataFrame(
        [(int(covered), int(total))], "covered_clients bigint, total_clients bigint"
    )


def distinct_client_names(categorized: DataFrame) -> DataFrame:
    """Distinct normalised names among the pairs (null once if present)."""
    return categorized.select("client_name").distinct()


def client_source_diversity(signals: DataFrame) -> DataFrame:
    """Per client: distinct sources of its kept pairs, kept pairs and the top
    source's share (0 when every source is null)."""
    per_source = signals.groupBy("client_id", "source").agg(F.count(F.lit(1)).alias("_n"))
    per_client = per_source.groupBy("client_id").agg(
        F.count("source").alias("sources"),
        F.sum("_n").alias("kept_pairs"),
        F.max(F.when(F.col("source").isNotNull(), F.col("_n"))).alias("_top"),
    )
    return per_client.select(
        "client_id",
        "sources",
        F.col("kept_pairs").cast("long").alias("kept_pairs"),
        F.coalesce(F.col("_top") / F.col("kept_pairs"), F.lit(0.0)).alias("top_share"),
    )


def daily_category_volume(signals: DataFrame) -> DataFrame:
    """Distinct articles and pairs per (article date, category) of kept pairs."""
    return (
        signals.where(F.col("article_date").isNotNull())
        .groupBy("article_date", "category")
        .agg(F.count_distinct("article_id").alias("articles"), F.count(F.lit(1)).alias("pairs"))
    )


def stratified_sample(
    categorized: DataFrame, n: int = 50, seed: int = 7, by: str = "category"
) -> DataFrame:
    """Up to ``n`` pairs per category, each subset of that size equally likely.

    Rows are ordered by a seeded 64-bit hash of the pair, and the first ``n``
    per category are kept; Spark applies that limit inside every map task
    before the shuffle, so a large category never moves whole.
    """
    key = F.xxhash64(F.lit(seed), F.col("client_id"), F.col("article_id"))
    order = Window.partitionBy(by).orderBy(key, "client_id", "article_id")
    return (
        categorized.withColumn("_pick", F.row_number().over(order))
        .where(F.col("_pick") <= n)
        .select("client_id", "article_id", by, "title")
    )


def rank_drift(ranked_a: DataFrame, ranked_b: DataFrame) -> DataFrame:
    """Per kept pair: rank and score at two run dates and the rank change."""
    a = ranked_a.select("client_id", "article_id", F.col("rank").alias("rank_a"), F.col("score").alias("score_a"))
    b = ranked_b.select("client_id", "article_id", F.col("rank").alias("rank_b"), F.col("score").alias("score_b"))
    return a.join(b, ["client_id", "article_id"]).select(
        "client_id",
        "article_id",
        "rank_a",
        "rank_b",
        "score_a",
        "score_b",
        (F.col("rank_b") - F.col("rank_a")).alias("rank_change"),
    )


def client_topic_trend(categorized: DataFrame) -> DataFrame:
    """Per client, week (Monday) and category of its kept, dated pairs: pairs,
    share of the client's pairs that week, and the change of that share since
    the client's previous week with the category (null for its first week).

    Windows are bounded: shares partition by (client, week), at most one row
    per category; changes partition by (client, category), one row per week.
    """
    dated = kept(categorized).withColumn("article_date", parse_compact_date("end_date")).where(
        F.col("article_date").isNotNull()
    )
    weekly = dated.groupBy("client_id", monday_of("article_date").alias("week_start"), "category").agg(
        F.count(F.lit(1)).alias("pairs")
    )
    share = F.col("pairs") / F.sum("pairs").over(Window.partitionBy("client_id", "week_start"))
    with_share = weekly.withColumn("share", share)
    previous = F.lag("share").over(Window.partitionBy("client_id", "category").orderBy("week_start"))
    return with_share.withColumn("share_change", F.col("share") - previous)
