"""Score and rank of each kept pair within its client."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrank import config
from newsrank.operators.ranking import row_number_within


def lookup(mapping: dict, key: Column) -> Column:
    """``mapping[key]`` as a double, null for keys not in the mapping."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.try_element_at(F.create_map(*pairs), key)


def own_topic_percentile(settings: config.Settings = config.DEFAULT) -> Column:
    """The percentile of the topic the pair is categorised under; 0 for 'Otra'."""
    expr = None
    for t in settings.topics:
        cond = F.col("category") == t.label
        val = F.col(f"{t.key}_percentile")
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr.otherwise(F.lit(0.0))


def best_first() -> list[Column]:
    """The order of a client's articles: score, own-topic percentile, then id."""
    return [
        F.col("score").desc_nulls_last(),
        F.col("own_topic_percentile").desc_nulls_last(),
        F.col("article_id").asc_nulls_last(),
    ]


DELIVERED_COLUMNS = ["client_id", "article_id", "participation", "category"]
SCORE_COLUMNS = ["participation_weight", "category_weight", "own_topic_percentile", "score"]


def score_pairs(signals: DataFrame, settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Add the weights, the own-topic percentile and the score to pair signals."""
    return with_score(signals.withColumn("own_topic_percentile", own_topic_percentile(settings)), settings)


def with_score(signals: DataFrame, settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Add the weights and the score: participation weight * category weight +
    (reliability + recency), null when recency is null."""
    weighted = signals.withColumns(
        {
            "participation_weight": lookup(settings.participation_weights, F.col("participation")),
            "category_weight": lookup(settings.category_weights, F.col("category")),
        }
    )
    score = F.col("participation_weight") * F.col("category_weight") + (F.col("source_reliability") + F.col("recency"))
    return weighted.withColumn("score", score)


def rank_pairs(
    signals: DataFrame, settings: config.Settings = config.DEFAULT, keep: list[str] | None = None
) -> DataFrame:
    """Score every pair and rank it within its client.

    Rank orders by score descending with nulls last, then own-topic percentile
    descending, then article_id ascending. Ranking writes its rows once, so
    name the columns of ``signals`` to ``keep`` (default: all) where few are
    needed; they must include client_id and article_id.
    """
    columns = [*(keep or signals.columns), *SCORE_COLUMNS]
    scored = score_pairs(signals, settings).select(*columns)
    return row_number_within(scored, ["client_id"], best_first(), "rank").select(*columns, "rank")


def top_pairs(signals: DataFrame, k: int = 3, settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Each client's first ``k`` pairs as ``rank_pairs`` ranks them. Every task
    keeps at most ``k`` pairs of a client before the shuffle."""
    place = F.row_number().over(Window.partitionBy("client_id").orderBy(*best_first()))
    best = score_pairs(signals, settings).withColumn("rank", place).where(F.col("rank") <= k)
    return best.withColumn("rank", F.col("rank").cast("long"))


TOP_REPORT_COLUMNS = [
    "client_id",
    "client_name",
    "article_id",
    "source",
    "title",
    "participation",
    "category",
    "source_reliability",
    "recency",
    "participation_weight",
    "category_weight",
    "score",
    "own_topic_percentile",
    "rank",
]

PREVIEW_COLUMNS = [
    "client_id",
    "client_name",
    "article_id",
    "source",
    "title",
    "participation",
    "category",
    "score",
    "own_topic_percentile",
    "rank",
]


def top_report(top: DataFrame, limit: int = 300) -> DataFrame:
    """Score breakdown of ``top_pairs``, ordered by client and rank, first
    ``limit`` rows (a top-n sort: no full ordering of the table)."""
    return top.orderBy("client_id", "rank").limit(limit).select(*TOP_REPORT_COLUMNS)


def ranking_preview(ranked: DataFrame, limit: int = 300) -> DataFrame:
    """Any ``limit`` ranked rows, ten columns, for a quick look."""
    return ranked.select(*PREVIEW_COLUMNS).limit(limit)


def client_recommendations(ranked: DataFrame, client_id: int) -> DataFrame:
    """The ranked list of one client (ranks computed over the whole input)."""
    return ranked.where(F.col("client_id") == F.lit(client_id).cast("long")).select(
        "article_id", "title", "source", "category", "score", "rank"
    )


def categorization_deliverable(categorized: DataFrame, team: str) -> DataFrame:
    """Team tag, pair, participation and category for every pair, discarded
    pairs included. Pairs are unique by construction, so no distinct is needed."""
    return categorized.select(
        F.lit(team).alias("team"), "client_id", "article_id", "participation", "category"
    )


def recommendation_deliverable(ranked: DataFrame, team: str) -> DataFrame:
    """Team tag, pair, labels and rank for every kept pair (all ranks)."""
    return ranked.select(F.lit(team).alias("team"), *DELIVERED_COLUMNS, "rank")
