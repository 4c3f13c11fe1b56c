"""Rule-based labels of a pair: participation, topic flags and indexes,
dominant topic and final category. Projections only: no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank import config


def participation() -> Column:
    """'Cliente' on a name hit, else 'Sector' on a subsector or industry-group
    hit, else 'No_aplica'."""
    name = F.col("name_title_hits") + F.col("name_body_hits")
    sector = F.col("sector_title_hits") + F.col("sector_body_hits")
    industry = F.col("industry_title_hits") + F.col("industry_body_hits")
    return (
        F.when(name > 0, config.CLIENT)
        .when((sector > 0) | (industry > 0), config.SECTOR)
        .otherwise(config.NOT_APPLICABLE)
    )


def dominant_topic(settings: config.Settings = config.DEFAULT, suffix: str = "_index") -> Column:
    """Label of the topic with the largest positive index; ties go to the
    topic of lowest precedence number; all zero gives 'Ninguna'."""
    indexes = [F.col(f"{t.key}{suffix}") for t in settings.topics]
    top = F.greatest(*indexes) if len(indexes) > 1 else indexes[0]
    expr = None
    for t in settings.by_precedence:
        cond = (F.col(f"{t.key}{suffix}") > 0) & (F.col(f"{t.key}{suffix}") >= top)
        expr = F.when(cond, t.label) if expr is None else expr.when(cond, t.label)
    return expr.otherwise(config.NO_TOPIC)


def topic_indexes(settings: config.Settings = config.DEFAULT) -> dict[str, Column]:
    """``<topic>_index`` = title_weight * title hits + body hits."""
    return {
        f"{t.key}_index": F.lit(settings.title_weight) * F.col(f"{t.key}_title_hits")
        + F.col(f"{t.key}_body_hits")
        for t in settings.topics
    }


def final_category(participation_col="participation", topic_col="topic") -> Column:
    p, t = F.col(participation_col), F.col(topic_col)
    return F.when(p == config.NOT_APPLICABLE, config.DISCARDED).when(t == config.NO_TOPIC, config.OTHER).otherwise(t)


def categorize(pair_counts: DataFrame, settings: config.Settings = config.DEFAULT) -> DataFrame:
    """All columns of the base table plus participation, ``<topic>_present``,
    ``<topic>_index``, topic and category."""
    present = {
        f"{t.key}_present": ((F.col(f"{t.key}_title_hits") > 0) | (F.col(f"{t.key}_body_hits") > 0)).cast("int")
        for t in settings.topics
    }
    return (
        pair_counts.withColumn("participation", participation())
        .withColumns(present)
        .withColumns(topic_indexes(settings))
        .withColumn("topic", dominant_topic(settings))
        .withColumn("category", final_category())
    )


def article_dominant_topic(topic_counts: DataFrame, settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Per article: the topic indexes and the dominant topic, independent of clients."""
    return topic_counts.withColumns(topic_indexes(settings)).select(
        "article_id", *[f"{t.key}_index" for t in settings.topics], dominant_topic(settings).alias("topic")
    )


def composite_label(categorized: DataFrame) -> DataFrame:
    """'Descartable' when the pair has neither participation nor topic,
    otherwise 'participation|topic'."""
    label = F.when(
        (F.col("participation") == config.NOT_APPLICABLE) & (F.col("topic") == config.NO_TOPIC),
        config.DISCARDED,
    ).otherwise(F.concat_ws("|", "participation", "topic"))
    return categorized.select("client_id", "article_id", label.alias("composite_label"))
