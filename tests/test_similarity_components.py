"""Near duplicates and components against brute-force versions."""

import itertools
import re

import pytest
from pyspark.sql import functions as F

from newsrank.operators.clean import clean_articles, clean_links
from newsrank.operators.components import client_components
from newsrank.operators.similarity import near_duplicates, similar_classes
from newsrank.sources.scratch import write_scratch
from newsrank.sources.tables import Inputs


def shingles(text, size=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    if len(words) < 50:
        return None
    return {" ".join(words[i:i + size]) for i in range(len(words) - size + 1)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_near_duplicates_match_brute_force(spark, request, folder):
    articles = clean_articles(Inputs(spark, request.getfixturevalue(folder)).news_articles)
    sets = {r.article_id: shingles(r.body_text) for r in articles.select("article_id", "body_text").collect()}
    sets = {k: v for k, v in sets.items() if v}
    exact = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.7:
            exact[(a, b)] = j
    got = {(r.article_a, r.article_b): r.similarity for r in near_duplicates(articles).collect()}
    assert all(exact.get(k) == pytest.approx(v) for k, v in got.items()), "outputs must be exact and >= 0.7"
    strong = [k for k, v in exact.items() if v >= 0.9]
    assert sum(k in got for k in strong) >= 0.95 * len(strong)


def test_components_match_union_find(spark, small_dir):
    i = Inputs(spark, small_dir)
    links = clean_links(i.client_news, i.companies, i.news_articles)
    rows = links.collect()
    per_article = {}
    for r in rows:
        per_article.setdefault(r.article_id, []).append(r.client_id)
    parent = {r.client_id: r.client_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for clients in per_article.values():
        if len(clients) <= 50:
            for c in clients[1:]:
                ra, rb = find(clients[0]), find(c)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    expect = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.client_id: (r.component, r.size) for r in client_components(links).collect()}
    assert got == expect


def test_components_ignore_busy_articles(spark):
    links = spark.createDataFrame([(c, "busy") for c in range(1, 61)] + [(1, "x"), (2, "x"), (3, "y")], "client_id long, article_id string")
    got = {r.client_id: (r.component, r.size) for r in client_components(links).collect()}
    assert got[1] == (1, 2) and got[2] == (1, 2) and got[3] == (3, 1) and got[60] == (60, 1)
    assert len(got) == 60


def test_a_long_chain_is_one_component(spark):
    chain = [(c, f"new{a}") for a in range(129) for c in (a + 1, a + 2)]
    links = spark.createDataFrame(chain + [(500, "new900")], "client_id long, article_id string")
    got = {r.client_id: (r.component, r.size) for r in client_components(links).collect()}
    assert got == {**{c: (1, 130) for c in range(1, 131)}, 500: (500, 1)}


def test_shingle_sets_are_shuffled_by_class_alone(spark):
    """They are as large as the texts, so another shuffle by article would double the traffic."""
    rows = [("a1", "x", [1, 2, 3, 4]), ("a2", "x", [1, 2, 3, 4]), ("a3", "y", [1, 2, 3, 4, 5])]
    classes = write_scratch(spark.createDataFrame(rows, "article_id string, text_class string, shingles array<long>"), "classes")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        found = similar_classes(classes)
        assert [(r.class_a, r.class_b, r.similarity) for r in found.collect()] == [("x", "y", 0.8)]
        assert "hashpartitioning(article_id" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
