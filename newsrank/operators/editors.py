"""Editor judgements: canonical labels, one consensus label per pair, and
comparison with the rule-based labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank import config


def canonical(col: Column, labels) -> Column:
    """Trim and compare case-insensitively to ``labels``; the canonical
    spelling, or null for anything else."""
    mapping = []
    for label in labels:
        mapping += [F.lit(label.lower()), F.lit(label)]
    return F.try_element_at(F.create_map(*mapping), F.lower(F.trim(col)))


def _latest(value: str) -> Column:
    """The value with the latest labeled_at (ties: annotator ascending)
    among rows where it is non-null."""
    key = F.struct(
        (-F.unix_micros("labeled_at")).alias("t"), F.col("annotator").alias("a"), F.col(value).alias("v")
    )
    return F.min(F.when(F.col(value).isNotNull(), key)).getField("v")


def _differs(value: str) -> Column:
    """Whether the non-null values of a group are not all equal."""
    return F.coalesce(F.min(value) != F.max(value), F.lit(False))


def editor_label_consensus(pair_labels: DataFrame, settings: config.Settings = config.DEFAULT) -> DataFrame:
    """One label per judged pair, from distinct canonical judgements."""
    canon = pair_labels.select(
        "client_id",
        "article_id",
        canonical(F.col("participation"), config.PARTICIPATIONS).alias("participation"),
        canonical(F.col("category"), settings.categories).alias("category"),
        "annotator",
        "labeled_at",
    ).distinct()
    return canon.groupBy("client_id", "article_id").agg(
        _latest("participation").alias("participation"),
        _latest("category").alias("category"),
        F.count(F.lit(1)).alias("judgements"),
        (_differs("participation") | _differs("category")).alias("disagree"),
    )


def rule_vs_editor_confusion(consensus: DataFrame, categorized: DataFrame) -> DataFrame:
    """Pairs per (field, rule label, editor label) over judged pairs."""
    joined = consensus.select(
        "client_id",
        "article_id",
        F.col("participation").alias("_ep"),
        F.col("category").alias("_ec"),
    ).join(categorized.select("client_id", "article_id", "participation", "category"), ["client_id", "article_id"])
    parts = []
    for field, rule, editor in (("participation", "participation", "_ep"), ("category", "category", "_ec")):
        parts.append(
            joined.where(F.col(editor).isNotNull())
            .groupBy(F.col(rule).alias("rule_label"), F.col(editor).alias("editor_label"))
            .agg(F.count(F.lit(1)).alias("pairs"))
            .select(F.lit(field).alias("field"), "rule_label", "editor_label", "pairs")
        )
    return parts[0].unionByName(parts[1])
