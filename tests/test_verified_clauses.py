"""Single promises of jobs, each on a few made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from newsrank import schemas
from newsrank.operators.sketches import approx_distinct
from newsrank.plans import runs
from newsrank.sources.store import StageStore
from newsrank.streaming.arrivals import start_hourly_source_arrivals
from newsrank.streaming.feedback import FeedbackSink
from newsrank.streaming.sources import run_available


def test_small_distinct_counts_are_exact(spark):
    rows = spark.range(40_000).select((F.col("id") % 4000).alias("g"), F.xxhash64("id").alias("v"))
    assert approx_distinct(rows, ["g"], "v", "n").where("n != 10").count() == 0


def test_an_empty_rerun_replaces_the_date(spark, scratch):
    schema = "team string, client_id long, article_id string, participation string, category string, rank long"
    rows = spark.createDataFrame([("t", 1, "new1", "Cliente", "Otra", 1)], schema)
    for day, found in ((1, rows), (2, rows), (1, rows.where("false"))):
        runs.record_history(f"{scratch}/history", found, dt.date(2022, 9, day))
    assert [r.run_date for r in runs.read_history(spark, f"{scratch}/history").collect()] == [dt.date(2022, 9, 2)]


def test_the_order_of_files_does_not_change_hourly_counts(spark, scratch):
    start = dt.datetime(2022, 9, 1)
    def change(i, hour, late):
        at = start + dt.timedelta(hours=hour)
        return (i, f"new{i % 7}", "upsert", at, at + dt.timedelta(minutes=late), "http://a.example/x", None, None, None, None)
    rows = [change(i, i, 30 if i % 5 else 300) for i in range(100)]
    got = []
    for name, order in (("up", 1), ("down", -1)):
        for k, part in enumerate([rows[i : i + 25] for i in range(0, 100, 25)][::order]):
            spark.createDataFrame(part + part[:3], schemas.ARTICLE_UPDATES).coalesce(1).write.parquet(f"{scratch}/{name}/{k}")
        feed = spark.readStream.schema(schemas.ARTICLE_UPDATES).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/{name}/*")
        store = StageStore(spark, f"{scratch}/{name}-result")
        run_available(start_hourly_source_arrivals(feed, store, f"{scratch}/{name}-progress"))
        got.append(sorted(map(tuple, store.read("source_arrivals_hourly").collect())))
    assert got[0] == got[1] and len(got[0]) == 80


def test_views_of_an_empty_feed_are_empty(spark, scratch):
    sink = FeedbackSink(spark, scratch, {"daily": (lambda events: events.groupBy("day", "client_id").count(), 0, 0)})
    assert sink.view("daily").count() == 0
