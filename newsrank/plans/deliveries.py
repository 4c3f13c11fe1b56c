"""Deliveries of the recommendations that only hold what changed since the last one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.sources.csv import export_csv
from newsrank.sources.store import StageStore

PAIR = ["client_id", "article_id"]
VALUES = ["participation", "category", "rank"]


def changes_between(previous: DataFrame, current: DataFrame) -> DataFrame:
    """One row per pair that differs between two recommendation deliverables:
    ``added``, ``removed`` or ``changed``, with the current values and the old rank."""
    old = previous.select(*PAIR, F.struct(*VALUES).alias("old"))
    new = current.select(*PAIR, F.struct(*VALUES).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = old.join(new, PAIR, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return differing.select(*PAIR, change.alias("change"), *[f"new.{v}" for v in VALUES], F.col("old.rank").alias("old_rank"))


def deliver_changes(store: StageStore, current: DataFrame, day: dt.date) -> DataFrame:
    """Store ``current`` as the delivery of ``day`` and export what changed since
    the last delivery before that day, as CSV with a header.

    A first delivery consists of additions alone. Delivering a day again
    compares with the same earlier delivery, and so gives the same rows.
    """
    delivered = store.write(current, "delivery", run_id=day.isoformat())
    earlier = store.commits().where((F.col("table_name") == "delivery") & (F.col("run_id") < day.isoformat()))
    last = earlier.agg(F.max("run_id")).head()[0]
    previous = store.read("delivery", last) if last else delivered.limit(0)
    changes = store.write(changes_between(previous, delivered), "delivery_changes", run_id=day.isoformat())
    export_csv(changes, f"{store.root}/csv/{store.latest_version('delivery_changes')}")
    return changes
