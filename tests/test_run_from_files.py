"""Runs on inputs as they are delivered: CSV files and a JSON lexicon."""

import pytest
from pyspark.sql import functions as F

from newsrank import config, jobs, schemas
from newsrank.plans.runs import run_from_files
from newsrank.sources.csv import export_csv, read_csv_by_header
from newsrank.sources.lexicon import read_lexicon_json
from newsrank.sources.store import StageStore
from newsrank.sources.tables import Inputs

# Made up for the test.
ARTICLES = [
    ("new1", 'u,"v"', None, "", "  outer  ", 'line\r\nbreak\n"quoted", comma'), ("new2", "", "2022-01-01", None, "é ñ \u00a0", None),
    (None, None, None, None, None, None), ("new3", "\\", '"', ",", "\n", "\t"),
]


def test_values_come_through_in_any_order_of_columns(spark, scratch):
    table = spark.createDataFrame(ARTICLES, schemas.NEWS_ARTICLES)
    more = table.withColumn("editor", F.lit("x, y"))
    export_csv(more.select("body", "editor", "title", "url", "article_id", "end_date", "start_date"), f"{scratch}/a")
    back = read_csv_by_header(spark, f"{scratch}/a", schemas.NEWS_ARTICLES)
    assert back.schema.names == schemas.NEWS_ARTICLES.names
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))


def test_a_lacking_column_stops_the_read(spark, scratch):
    export_csv(spark.createDataFrame(ARTICLES, schemas.NEWS_ARTICLES).drop("title"), f"{scratch}/a")
    with pytest.raises(ValueError, match="title"):
        read_csv_by_header(spark, f"{scratch}/a", schemas.NEWS_ARTICLES)


def test_files_with_other_headers_are_not_mixed_up(spark, scratch):
    table = spark.createDataFrame([(1, "new1")], schemas.CLIENT_NEWS)
    export_csv(table, f"{scratch}/a/p1")
    export_csv(table.select("article_id", "client_id"), f"{scratch}/a/p2")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_by_header(spark, f"{scratch}/a/*", schemas.CLIENT_NEWS).collect()


def test_run_on_files_equals_run_on_tables(spark, scratch, small_dir):
    inputs = Inputs(spark, small_dir)
    for name in ("companies", "client_news", "news_articles"):
        table = getattr(inputs, name)
        export_csv(table.select(*sorted(table.columns)), f"{scratch}/{name}")
    topics = F.map_from_entries(F.collect_list(F.struct("topic", "terms")))
    inputs.topic_lexicon.coalesce(1).agg(F.to_json(topics).alias("value")).write.text(f"{scratch}/lexicon")
    assert read_lexicon_json(spark, f"{scratch}/lexicon").collect() == inputs.topic_lexicon.collect()
    store = StageStore(spark, f"{scratch}/run")
    settings = config.DEFAULT.with_(team="desk", as_of=config.as_date("2022-08-15"))
    paths = [f"{scratch}/{name}" for name in ("companies", "client_news", "news_articles", "lexicon")]
    got = run_from_files(spark, *paths, store, settings)
    want = jobs.recommendation_deliverable(spark, small_dir, team="desk", as_of="2022-08-15")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) != []
    assert store.has("categorization_deliverable") and store.has("csv_recommendation_deliverable")
