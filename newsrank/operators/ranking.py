"""Ranks and running totals that stay distributed when groups are huge.

A window ``partitionBy(g).orderBy(k)`` sends each group ``g`` to one task, and
a window without ``partitionBy`` sends the whole table to one task. Both break
when one client holds a third of all rows or when a rank is global. The
operators here range-partition the rows on ``(g, k)`` instead: Spark samples
split points, so a hot group is cut across many tasks. Each task numbers its
own slice, a small table of per-slice totals gives each slice its offset, and
offset + local position is the exact global answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range(df: DataFrame, keys: list, slices: int | None) -> DataFrame:
    """Range-partition on ``keys``. Without a slice count, adaptive execution
    may merge adjacent small ranges, which keeps them in key order."""
    return df.repartitionByRange(slices, *keys) if slices else df.repartitionByRange(*keys)


def _sliced(ranged: DataFrame) -> DataFrame:
    """Tag each row with its range slice and checkpoint the result.

    Range split points come from sampling, and the order of rows after a
    shuffle is not fixed, so two evaluations could cut different slices. The
    reliable checkpoint (in ``spark.checkpoint.dir``) fixes the slices once
    for every branch that reads them and for any recomputation after a lost
    executor.
    """
    return ranged.withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)


def running_total(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    out: str,
    weight: Column | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (default 1) over the rows of the same
    ``by`` group that sort strictly before this row by ``order``.

    ``order`` must be a total order within each group (ties would be summed in
    an arbitrary order). ``by`` columns are compared null-safely.
    """
    w = weight if weight is not None else F.lit(1)
    ranged = _sliced(_range(df.withColumn("_w", w.cast("long")), [F.col(b).asc_nulls_first() for b in by] + list(order), slices))
    before = Window.partitionBy("_slice", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(before), F.lit(0)))
    totals = ranged.groupBy(*by, "_slice").agg(F.sum("_w").alias("_slice_w"))
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(b).alias(f"_o_{b}") for b in by],
        F.col("_slice").alias("_o_slice"),
        F.coalesce(F.sum("_slice_w").over(earlier), F.lit(0)).alias("_offset"),
    )
    cond = [local["_slice"] == offsets["_o_slice"]] + [
        local[b].eqNullSafe(offsets[f"_o_{b}"]) for b in by
    ]
    joined = local.join(offsets, cond)
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop(
        "_w", "_slice", "_local", "_offset", "_o_slice", *[f"_o_{b}" for b in by]
    )


def row_number_within(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], out: str = "rank", slices: int | None = None
) -> DataFrame:
    """``row_number`` over ``partitionBy(by).orderBy(order)``, as a long,
    computed without gathering any group into one task."""
    numbered = running_total(df, by, order, "_before", slices=slices)
    return numbered.withColumn(out, (F.col("_before") + 1).cast("long")).drop("_before")


def _percent(below: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    share = F.when(F.col("_size") <= 1, F.lit(0.0)).otherwise(
        F.col("_below").cast("double") / (F.col("_size") - 1).cast("double")
    )
    return below.select(*by, value, share.alias(out))


def percent_rank_of_counts(
    df: DataFrame, by: Sequence[str], value: str, out: str, weight: str | None = None
) -> DataFrame:
    """Per ``(by, value)``: ``out`` = rows of the group with a strictly smaller
    ``value`` / (rows of the group - 1), 0 for a one-row group — the same as
    ``percent_rank()`` over ``partitionBy(by).orderBy(value)``.

    ``value`` must be a count of something in the data. Counts that add up to
    N have at most sqrt(2 N) distinct values, so the histogram that the window
    runs over stays small whatever the input, also in one task. With ``weight``,
    a row stands for that many equal ones.
    """
    hist = df.groupBy(*by, value).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_n"))
    group = Window.partitionBy(*by)
    earlier = group.orderBy(F.col(value).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    below = hist.withColumns(
        {"_below": F.coalesce(F.sum("_n").over(earlier), F.lit(0)), "_size": F.sum("_n").over(group)}
    )
    return _percent(below, by, value, out)


def percent_rank_table(df: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """``percent_rank_of_counts`` for values of any kind: the histogram may be
    as long as the input, so it is summed with ``running_total``."""
    hist = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    below = running_total(hist, by, [F.col(value).asc_nulls_first()], "_below", weight=F.col("_n"))
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_size"))
    return _percent(below.join(sizes, list(by)) if by else below.join(F.broadcast(sizes)), by, value, out)


def previous_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    slices: int | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``by`` group
    ordered by the columns ``order`` ascending (null for the first row), like
    ``lag`` over ``partitionBy(by).orderBy(order)`` but without gathering a
    group into one task. ``order`` must be a total order within each group.

    Each range slice takes ``lag`` locally; the first row of a group in a
    slice takes the last value of that group in the previous slice, found in
    a small table of per-slice last values.
    """
    sort = [F.col(c).asc_nulls_first() for c in order]
    ranged = _sliced(_range(df, [F.col(b).asc_nulls_first() for b in by] + sort, slices))
    in_slice = Window.partitionBy("_slice", *by).orderBy(*sort)
    local = ranged.withColumn("_prev", F.lag(value).over(in_slice)).withColumn(
        "_first", F.row_number().over(in_slice) == 1
    )
    last = F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))).getField("_v")
    lasts = ranged.groupBy(*by, "_slice").agg(last.alias("_last"))
    carried = lasts.select(
        *[F.col(b).alias(f"_o_{b}") for b in by],
        F.col("_slice").alias("_o_slice"),
        F.lag("_last").over(Window.partitionBy(*by).orderBy("_slice")).alias("_carried"),
    )
    cond = [local["_slice"] == carried["_o_slice"]] + [local[b].eqNullSafe(carried[f"_o_{b}"]) for b in by]
    joined = local.join(carried, cond)
    return joined.withColumn(out, F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_prev"))).drop(
        "_slice", "_prev", "_first", "_carried", "_o_slice", *[f"_o_{b}" for b in by]
    )
