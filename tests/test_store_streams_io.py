"""Atomic stage tables, CSV round trips and stream replays."""

import datetime as dt

from pyspark.sql import functions as F

from newsrank.operators.clean import clean_articles
from newsrank.operators.feedback import clean_feedback
from newsrank.sources.csv import export_csv, read_csv
from newsrank.sources.store import StageStore
from newsrank.sources.tables import Inputs
from newsrank.streaming.articles import ArticleChangeLog
from newsrank.streaming.feedback import FeedbackSink
from newsrank.streaming.sources import run_available, stream_input, table_glob


def test_uncommitted_versions_are_invisible(spark, scratch):
    store = StageStore(spark, scratch)
    store.write(spark.range(5), "t", run_id="r1")
    # A half-written version: files exist, no commit.
    spark.range(100).write.parquet(store.version_path("t", "half"))
    assert store.read("t").count() == 5
    assert not store.has("other")
    store.write(spark.range(3), "t", run_id="r2")
    assert store.read("t").count() == 3
    assert store.read("t", run_id="r1").count() == 5


def test_append_adds_parts_without_rewriting(spark, scratch):
    store = StageStore(spark, scratch)
    store.write(spark.range(4), "t")
    first = store.paths("t")
    store.append(spark.range(10, 12), "t")
    assert store.paths("t")[: len(first)] == first
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3, 10, 11]


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up values with separators, quotes, newlines, accents and blanks.
    rows = [("a, b", 1, 'dijo "hola"'), ("línea\nnueva", 2, "  espacios  "), ("", 3, None), (None, 4, "ñandú")]
    df = spark.createDataFrame(rows, "x string, n bigint, y string")
    export_csv(df, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", df.schema)
    assert sorted(back.collect(), key=lambda r: r.n) == sorted(df.collect(), key=lambda r: r.n)


def test_feedback_landing_is_exactly_once(spark, scratch, small_dir):
    raw = Inputs(spark, small_dir).client_feedback
    sink = FeedbackSink(spark, scratch)
    sink._land(raw, 0)
    sink._land(raw, 0)  # a replayed batch
    sink._land(raw.limit(20), 1)  # redelivered events in a later batch
    landed = sink.events().select(clean_feedback(raw).columns)
    assert landed.count() == landed.select("event_id").distinct().count()
    assert sorted(map(tuple, landed.collect())) == sorted(map(tuple, clean_feedback(raw).collect()))


def test_article_merge_survives_stop_and_restart(spark, scratch, small_dir):
    inputs = Inputs(spark, small_dir)
    feed = inputs.article_updates
    # Split the feed into arrival-ordered files so the stream has several batches.
    cut = feed.approxQuantile("update_id", [0.5], 0.0)[0]
    feed.where(F.col("update_id") <= cut).write.parquet(f"{scratch}/feed/p0")
    feed.where(F.col("update_id") > cut).write.parquet(f"{scratch}/feed/p1")
    stopped = ArticleChangeLog(spark, f"{scratch}/stopped")
    run_available(stopped.start(stream_input(spark, f"{scratch}/feed/p0", "article_updates")))
    # Restart on the same progress with all files: the first part is not re-applied.
    run_available(stopped.start(stream_input(spark, f"{scratch}/feed/*", "article_updates")))
    whole = ArticleChangeLog(spark, f"{scratch}/whole")
    run_available(whole.start(stream_input(spark, table_glob(small_dir, "article_updates"), "article_updates")))
    base = clean_articles(inputs.news_articles)
    a = sorted(map(tuple, stopped.merged(base).collect()), key=str)
    b = sorted(map(tuple, whole.merged(base).collect()), key=str)
    assert a == b


def test_replayed_change_batch_changes_nothing(spark, scratch, small_dir):
    inputs = Inputs(spark, small_dir)
    log = ArticleChangeLog(spark, scratch)
    log._append(inputs.article_updates, 0)
    once = sorted(map(tuple, log.merged(clean_articles(inputs.news_articles)).collect()), key=str)
    log._append(inputs.article_updates, 0)
    twice = sorted(map(tuple, log.merged(clean_articles(inputs.news_articles)).collect()), key=str)
    assert once == twice


def test_late_older_change_does_not_win(spark, scratch):
    base = spark.createDataFrame(
        [("a", "u", "s", "e", "t", "b")], "article_id string, url string, start_date string, end_date string, title string, body string"
    )
    t = dt.datetime(2022, 8, 1, 12)
    schema = "update_id long, article_id string, op string, event_time timestamp, arrived_at timestamp, url string, start_date string, end_date string, title string, body string"
    newer = spark.createDataFrame([(2, "a", "UPSERT ", t, t, "u2", None, None, "nuevo", None)], schema)
    older = spark.createDataFrame([(1, "a", "delete", t - dt.timedelta(hours=1), t + dt.timedelta(days=1), None, None, None, None, None)], schema)
    log = ArticleChangeLog(spark, scratch)
    log._append(newer, 0)
    log._append(older, 1)
    rows = log.merged(base).collect()
    assert [(r.article_id, r.title, r.version_time) for r in rows] == [("a", "nuevo", t)]
