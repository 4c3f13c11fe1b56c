"""Laws of whole runs: history, drift, reruns and stored statistics."""

import datetime as dt

from pyspark.sql import functions as F

from newsrank import config, jobs
from newsrank.operators import reports
from newsrank.plans import runs
from newsrank.sources.store import StageStore
from newsrank.sources.tables import Inputs


def test_history_replaces_only_the_rerun_date(spark, small_dir, scratch):
    base = jobs.recommender(spark, small_dir, "history-test")
    path = f"{scratch}/history"
    first = base.at(dt.date(2022, 9, 1)).recommendation_deliverable
    second = base.at(dt.date(2022, 9, 8)).recommendation_deliverable
    runs.record_history(path, first, dt.date(2022, 9, 1))
    runs.record_history(path, second, dt.date(2022, 9, 8))
    runs.record_history(path, second, dt.date(2022, 9, 8))
    history = runs.read_history(spark, path)
    per_date = {r.run_date: r["count"] for r in history.groupBy("run_date").count().collect()}
    assert per_date == {dt.date(2022, 9, 1): first.count(), dt.date(2022, 9, 8): second.count()}


def test_rank_changes_sum_to_zero_per_client(spark, small_dir):
    drift = jobs.rank_drift_between_dates(spark, small_dir)
    assert drift.groupBy("client_id").agg(F.sum("rank_change").alias("s")).where("s != 0").count() == 0


def test_two_runs_give_identical_tables(spark, small_dir, scratch):
    inputs = Inputs(spark, small_dir)
    a = StageStore(spark, f"{scratch}/a")
    b = StageStore(spark, f"{scratch}/b")
    runs.daily_recommendation_run(inputs, a, config.DEFAULT, run_id="one")
    runs.daily_recommendation_run(inputs, b, config.DEFAULT, run_id="two")
    for stage in runs.STAGES:
        assert sorted(map(tuple, a.read(stage).collect()), key=str) == sorted(map(tuple, b.read(stage).collect()), key=str)
    stats = {r.column_name: r for r in a.statistics("categorized_pairs").collect()}
    table = a.read("categorized_pairs")
    assert stats["client_id"].row_count == table.count()
    assert stats["title"].null_count == table.where(F.col("title").isNull()).count()
    exact = table.select(F.countDistinct("article_id")).first()[0]
    assert abs(stats["article_id"].distinct_estimate - exact) <= max(1, 0.05 * exact)


def test_resume_keeps_committed_stages(spark, small_dir, scratch):
    inputs = Inputs(spark, small_dir)
    store = StageStore(spark, scratch)
    runs.daily_recommendation_run(inputs, store, config.DEFAULT, run_id="r")
    before = store.paths("categorized_pairs", "r")
    runs.resume_run(inputs, store, "r")
    assert store.paths("categorized_pairs", "r") == before
    assert runs.committed_stages(store, "r") == list(runs.STAGES)


def test_kept_pairs_are_the_recommendations(spark, small_dir):
    r = jobs.recommender(spark, small_dir, "kept-test")
    kept = reports.kept(r.categorized).select("client_id", "article_id")
    recs = r.recommendation_deliverable.select("client_id", "article_id")
    assert kept.exceptAll(recs).count() == 0 and recs.exceptAll(kept).count() == 0
