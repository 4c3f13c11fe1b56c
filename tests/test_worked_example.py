"""A small hand-worked run from raw rows to both deliverables."""

import datetime as dt

import pytest

from newsrank import config
from newsrank.plans.recommend import Recommender
from newsrank.schemas import CLIENT_NEWS, COMPANIES, NEWS_ARTICLES, TOPIC_LEXICON
from newsrank.sources.tables import Inputs

# Made-up clients, articles and lexicon for the test.
COMPANY_ROWS = [
    (1, "Andina SA", "energia", "div", "generacion electrica", "cls"),
    (2, "Rio Claro Ltda", "alimentos", "div", "lacteos", "cls"),
    (3, "Sin Noticias SAS", "mineria", "div", "carbon", "cls"),
]
ARTICLE_ROWS = [
    ("a1", "https://uno.example/x", "2022-08-01", "2022-08-11", "Andina sube tasas", "El dolar y la tasa"),
    ("a2", "https://uno.example/y", "2022-08-01", "2022-08-16", "Energia y medio ambiente", "tasa tasa tasa"),
    ("a3", "http://dos.example/z", "2022-07-01", "2022-08-01", None, "RIO CLARO abre planta"),
    ("a4", "https://tres.example/w", "2022-08-01", "2022-08-21", "Nuevas leyes", "Aplican a lacteos y al dólar"),
]
LINK_ROWS = [(1, "a1"), (1, "a2"), (1, "a9"), (2, "a1"), (2, "a3"), (2, "a4"), (2, "a4")]
LEXICON_ROWS = [
    ("macroeconomicas", ["tasa", "dolar"]),
    ("sostenibilidad", ["medio ambiente", "ambiente"]),
    ("innovacion", ["invento"]),
    ("regulaciones", ["ley"]),
    ("alianzas", ["pacto"]),
    ("reputacion", ["fama"]),
]


@pytest.fixture(scope="module")
def example(spark):
    inputs = Inputs(
        spark,
        companies=spark.createDataFrame(COMPANY_ROWS, COMPANIES),
        news_articles=spark.createDataFrame(ARTICLE_ROWS, NEWS_ARTICLES),
        client_news=spark.createDataFrame(LINK_ROWS, CLIENT_NEWS),
        topic_lexicon=spark.createDataFrame(LEXICON_ROWS, TOPIC_LEXICON),
    )
    return Recommender(inputs, config.DEFAULT.with_(as_of=dt.date(2022, 8, 21), team="equipo"))


def test_categorisation_labels(example):
    rows = {(r.client_id, r.article_id): (r.participation, r.category)
            for r in example.categorization_deliverable.collect()}
    assert rows == {
        (1, "a1"): ("Cliente", "Macroeconomia"),
        (1, "a2"): ("Sector", "Sostenibilidad"),
        (2, "a1"): ("No_aplica", "Descartable"),
        (2, "a3"): ("Cliente", "Otra"),
        (2, "a4"): ("Sector", "Regulaciones"),
    }


def test_scores_and_ranks(example):
    rows = {(r.client_id, r.article_id): r for r in example.ranked.collect()}
    assert set(rows) == {(1, "a1"), (1, "a2"), (2, "a3"), (2, "a4")}
    expect = {
        (1, "a1"): (1.0, 0.5, 5.5, 1),
        (1, "a2"): (1.0, 0.75, 3.55, 2),
        (2, "a4"): (0.0, 1.0, 2.6, 1),
        (2, "a3"): (0.0, 0.0, 1.0, 2),
    }
    for key, (reliability, recency, score, rank) in expect.items():
        r = rows[key]
        assert r.source_reliability == pytest.approx(reliability)
        assert r.recency == pytest.approx(recency)
        assert r.score == pytest.approx(score)
        assert r.rank == rank


def test_recommendations_are_the_kept_categorisations(example):
    kept = {(r.client_id, r.article_id, r.participation, r.category)
            for r in example.categorization_deliverable.collect() if r.category != "Descartable"}
    recs = example.recommendation_deliverable.collect()
    assert {(r.client_id, r.article_id, r.participation, r.category) for r in recs} == kept
    assert {r.team for r in recs} == {"equipo"}
