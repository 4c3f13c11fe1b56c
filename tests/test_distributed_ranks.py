"""The skew-safe ranking operators equal Spark's window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from newsrank.operators.ranking import percent_rank_of_counts, percent_rank_table, previous_within, row_number_within, running_total


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        # One hot group holds about a third of the rows; values tie often.
        g = 0 if rnd.random() < 0.35 else rnd.randint(1, 40)
        v = rnd.choice([None, rnd.randint(0, 6), rnd.random()]) if i % 17 else None
        rows.append((i, g, float(v) if v is not None else None, rnd.randint(0, 3)))
    return spark.createDataFrame(rows, "id long, g long, v double, w long")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.select(key, value).collect()}


def test_row_number_matches_window(skewed):
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    ours = row_number_within(skewed, ["g"], order, "rank")
    ref = skewed.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert as_dict(ours, "id", "rank") == as_dict(ref, "id", "rank")


def test_running_total_matches_window(skewed):
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    ours = running_total(skewed, ["g"], order, "t", weight=F.col("w"))
    before = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ref = skewed.withColumn("t", F.coalesce(F.sum("w").over(before), F.lit(0)))
    assert as_dict(ours, "id", "t") == as_dict(ref, "id", "t")


def test_previous_matches_lag(skewed):
    ours = previous_within(skewed.where(F.col("v").isNotNull()), ["g"], ["v", "id"], "id", "prev")
    ref = skewed.where(F.col("v").isNotNull()).withColumn(
        "prev", F.lag("id").over(Window.partitionBy("g").orderBy("v", "id"))
    )
    assert as_dict(ours, "id", "prev") == as_dict(ref, "id", "prev")


@pytest.mark.parametrize("ranks", [percent_rank_table, percent_rank_of_counts])
@pytest.mark.parametrize("by", [[], ["g"]])
def test_percent_rank_matches_window(skewed, by, ranks):
    data = skewed.where(F.col("v").isNotNull())
    table = ranks(data, by, "v", "p")
    ours = data.join(table, by + ["v"])
    w = Window.partitionBy(*by).orderBy("v") if by else Window.orderBy("v")
    ref = data.withColumn("p", F.percent_rank().over(w))
    a, b = as_dict(ours, "id", "p"), as_dict(ref, "id", "p")
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k]) for k in a)


@pytest.mark.parametrize("ranks", [percent_rank_table, percent_rank_of_counts])
def test_single_row_group_gets_zero(spark, ranks):
    df = spark.createDataFrame([(1, 5)], "id long, v long")
    assert ranks(df, [], "v", "p").first()["p"] == 0.0


def test_many_slices_match_windows(skewed):
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    ours = row_number_within(skewed, ["g"], order, "rank", slices=7)
    ref = skewed.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert as_dict(ours, "id", "rank") == as_dict(ref, "id", "rank")
    data = skewed.where(F.col("v").isNotNull())
    prev = previous_within(data, ["g"], ["v", "id"], "id", "prev", slices=7)
    lag = data.withColumn("prev", F.lag("id").over(Window.partitionBy("g").orderBy("v", "id")))
    assert as_dict(prev, "id", "prev") == as_dict(lag, "id", "prev")
