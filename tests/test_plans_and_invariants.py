"""Plan shape and invariants of the recommendation run."""

import pytest
from pyspark.sql import functions as F

from newsrank import jobs
from newsrank.plans.recommend import Recommender
from newsrank.sources.tables import Inputs


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return jobs.recommender(spark, small_dir, "invariants")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_or_cartesian_in_the_pair_plan(spark, small_dir):
    plan = Recommender(Inputs(spark, small_dir)).pair_counts_plan()
    text = plan_text(plan)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "Python" not in text


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = Recommender(Inputs(spark, small_dir)).pair_counts_plan()
    scans = [line for line in plan_text(plan).splitlines() if "FileScan parquet" in line and "client_news" in line]
    assert scans and all("ReadSchema: struct<client_id:bigint,article_id:string>" in s for s in scans)


def test_ranks_run_one_to_n_per_client(run):
    per = run.ranked.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"),
        F.count_distinct("rank").alias("d"),
    )
    assert per.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0


def test_pair_keys_are_unique(run):
    c = run.categorized
    assert c.count() == c.select("client_id", "article_id").distinct().count()


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    a = sorted(map(tuple, jobs.recommendation_deliverable(spark, small_dir).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, jobs.recommendation_deliverable(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
