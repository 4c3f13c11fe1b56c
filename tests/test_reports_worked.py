"""Worked examples for copies between sources, article versions, input checks and streamed labels.

All rows here are made up for the tests.
"""

import datetime as dt
import itertools

from newsrank import schemas
from newsrank.operators.clean import clean_articles
from newsrank.operators.quality import broken_rows, violations
from newsrank.operators.similarity import near_duplicates, source_duplicate_share
from newsrank.operators.versions import article_version_history
from newsrank.sources import catalog
from newsrank.sources.lexicon import clean_lexicon
from newsrank.streaming.labels import LabelConsensus
from newsrank.streaming.sources import run_available, stream_input


def text(seed, words=60, changed=()):
    return " ".join(f"w{seed}x{i}" if i not in changed else f"other{i}" for i in range(words))


def articles(spark, rows):
    full = [(i, url, None, "2022-08-01", "t", body) for i, url, body in rows]
    return clean_articles(spark.createDataFrame(full, schemas.NEWS_ARTICLES))


def test_copies_between_sources(spark):
    a, b, c = "https://a.example/", "https://b.example/", "https://c.example/"
    found = source_duplicate_share(articles(spark, [
        ("1", a + "1", text(1)), ("2", b + "2", text(1)),  # equal texts of two sources
        ("3", a + "3", text(2)), ("4", a + "4", text(2)),  # copies within one source
        ("5", c + "5", text(3)), ("6", b + "6", text(3, changed=(59,))),  # nearly equal
        ("7", c + "7", "short"), ("8", b + "8", "short"), ("9", None, text(1)), ("10", c + "x", None),
    ]))
    assert sorted(map(tuple, found.collect())) == [(a, 3, 1, 1 / 3), (b, 3, 2, 2 / 3), (c, 3, 1, 1 / 3)]


def test_every_pair_of_many_copies(spark):
    rows = [(f"{i:02}", None, text(1, changed=(59,) if i % 3 == 0 else ())) for i in range(12)]
    got = {(r.article_a, r.article_b): r.similarity for r in near_duplicates(articles(spark, rows)).collect()}
    assert got == {
        (x[0], y[0]): 1.0 if x[2] == y[2] else 55 / 57 for x, y in itertools.combinations(rows, 2)
    }


def test_versions_follow_event_time(spark):
    def change(update, article, op, hour, title):
        time = dt.datetime(2022, 8, 1, hour)
        return (update, article, op, time, time, None, None, None, title, None)

    feed = spark.createDataFrame([
        change(4, "a", "upsert", 9, "late"), change(1, "a", " UPSERT", 5, "first"), change(2, "a", "upsert", 5, "wins"),
        change(3, "a", "delete", 7, None), change(3, "a", "delete", 7, None), change(5, "new", "upsert", 1, "n"),
    ], schemas.ARTICLE_UPDATES)
    found = article_version_history(articles(spark, [("a", None, "b")]), feed).orderBy("article_id", "version").collect()
    hours = [(r.article_id, r.version, r.valid_from and r.valid_from.hour, r.valid_to and r.valid_to.hour, r.title) for r in found]
    assert hours == [("a", 1, None, 5, "t"), ("a", 2, 5, 7, "wins"), ("a", 3, 9, None, "late"), ("new", 1, 1, None, "n")]


def test_broken_rows_are_kept_with_their_rule(spark):
    companies = spark.createDataFrame([(1, "x", *[None] * 4), (1, "y", *[None] * 4), (None, None, *[None] * 4), (2, "z", *[None] * 4)], schemas.COMPANIES)
    links = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (9, "a"), (2, "?"), (None, "a")], schemas.CLIENT_NEWS)
    news = spark.createDataFrame([("a", "https://s.example/1", None, "2022-13-01", "t", "b"), ("b", None, None, None, None, "b")], schemas.NEWS_ARTICLES)
    terms = spark.createDataFrame([("t1", ["Uno", "dos", "uno", None]), ("t2", ["UNO"]), ("t3", [])], schemas.TOPIC_LEXICON)
    broken = broken_rows(companies, links, news, terms)
    found = {(r.table_name, r.rule): r.violations for r in violations(broken).collect()}
    assert found == {
        ("companies", "null_key"): 1, ("companies", "repeated_key"): 2, ("companies", "null_name"): 1,
        ("client_news", "null_key"): 1, ("client_news", "repeated_row"): 2,
        ("client_news", "unknown_client"): 1, ("client_news", "unknown_article"): 1,
        ("news_articles", "null_key"): 0, ("news_articles", "repeated_key"): 0, ("news_articles", "bad_date"): 1,
        ("news_articles", "null_date"): 1, ("news_articles", "no_source"): 1, ("news_articles", "null_text"): 1,
        ("topic_lexicon", "repeated_term"): 2,
    }
    assert {r.client_name for r in broken["companies"].where("rule = 'repeated_key'").collect()} == {"x", "y"}
    assert {r.topic: r.terms for r in clean_lexicon(terms).collect()} == {"t1": ["Uno", "dos"], "t2": ["UNO"], "t3": []}


def test_an_old_judgement_that_arrives_late_changes_nothing(spark, scratch):
    def land(label, day):
        row = (1, "a", label, " otra", "ed", dt.datetime(2022, 8, day))
        spark.createDataFrame([row], schemas.PAIR_LABELS).write.mode("append").parquet(f"{scratch}/feed")
        labels = LabelConsensus(spark, f"{scratch}/labels", parts=3)  # a new object: progress is stored
        run_available(labels.start(stream_input(spark, f"{scratch}/feed", "pair_labels")))
        return [tuple(r) for r in labels.consensus().collect()]

    assert LabelConsensus(spark, f"{scratch}/none").consensus().count() == 0
    assert land("SECTOR", 5) == [(1, "a", "Sector", "Otra", 1, False)]
    assert land("Cliente", 2) == [(1, "a", "Sector", "Otra", 2, True)]
    assert land("Cliente", 2) == [(1, "a", "Sector", "Otra", 2, True)]


def test_publishing_again_replaces_the_table(spark, scratch):
    for run, clients in enumerate(([1, 1, 2], [3])):
        rows = spark.createDataFrame([(c, "a") for c in clients], schemas.CLIENT_NEWS)
        catalog.publish(rows, "published_links", f"{scratch}/{run}")
    assert [tuple(r) for r in catalog.table_sizes(spark, ["published_links"]).collect()] == [("published_links", 2, 1, 1)]
    spark.sql("DROP TABLE published_links")
