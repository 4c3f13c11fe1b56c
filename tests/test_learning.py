"""Learned models: held-out quality and output shape."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsrank import config
from newsrank.operators import editors, learn, reports, suggest
from newsrank.plans.recommend import Recommender
from newsrank.sources.scratch import write_scratch
from newsrank.sources.store import StageStore
from newsrank.sources.tables import Inputs


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return Recommender(Inputs(spark, small_dir))


@pytest.mark.parametrize("field,labels,kept", [
    ("participation", config.PARTICIPATIONS, False),
    ("category", [c for c in config.DEFAULT.categories if c != config.DISCARDED], True),
])
def test_classifier_is_no_worse_than_rules_on_held_out_pairs(run, field, labels, kept):
    pairs = reports.kept(run.categorized) if kept else run.categorized
    consensus = editors.editor_label_consensus(run.inputs.pair_labels)
    predicted, metrics = learn.learned_labels(pairs, consensus, field, labels)
    m = metrics.first()
    assert m.heldout_accuracy >= m.rule_accuracy - 0.02
    assert predicted.count() == pairs.count()
    assert predicted.where(~F.col(f"predicted_{field}").isin(list(labels))).count() == 0


def counted(spark, df, column):
    """``df`` with ``column`` passed through a function that counts its calls."""
    calls = spark.sparkContext.accumulator(0)

    def same(value):
        calls.add(1)
        return value

    return df.withColumn(column, F.udf(same, df.schema[column].dataType)(column)), calls


def test_classifier_computes_the_features_once(spark, run):
    pairs, calls = counted(spark, write_scratch(run.categorized, "pairs"), "name_body_hits")
    consensus = editors.editor_label_consensus(run.inputs.pair_labels)
    predicted, _ = learn.learned_labels(pairs, consensus, "participation", config.PARTICIPATIONS)
    assert predicted.count() == calls.value


def test_classifier_matches_pairs_with_labels_once(spark, run):
    labels = write_scratch(editors.editor_label_consensus(run.inputs.pair_labels), "labels")
    noted, calls = counted(spark, labels, "participation")
    learn.learned_labels(run.categorized, noted, "participation", config.PARTICIPATIONS)
    assert calls.value <= 2 * labels.count()  # to filter and to keep


def test_topic_clusters_count_topics_once(spark):
    indexes = [f"{t.key}_index" for t in config.DEFAULT.topics]
    rows = spark.range(40).select(F.col("id").alias("article_id"), *[(F.col("id") % (i + 2)).alias(c) for i, c in enumerate(indexes)])
    noted, calls = counted(spark, rows, indexes[0])
    assert len(learn.topic_clusters(noted, k=3).collect()) == calls.value


def test_seeded_split_is_reproducible(spark):
    df = spark.range(200).withColumn("u", learn.seeded_fraction(7, F.col("id")))
    a = [r.u for r in df.collect()]
    b = [r.u for r in df.repartition(5).orderBy("id").collect()]
    assert a == b and all(0 <= x < 1 for x in a)


def test_topic_clusters_cover_every_article(spark, small_dir):
    from newsrank.operators import classify, counts
    from newsrank.operators.clean import clean_articles
    from newsrank.sources import lexicon

    i = Inputs(spark, small_dir)
    idx = classify.article_dominant_topic(
        counts.article_topic_counts(clean_articles(i.news_articles), lexicon.topic_patterns(i.topic_lexicon))
    )
    clusters = learn.topic_clusters(idx, k=3)
    assert clusters.count() == idx.count() > idx.where(F.col("topic") != config.NO_TOPIC).count()


def test_every_client_gets_its_unlinked_suggestions(spark):
    """Made-up feedback: client 1 is linked to all but 12 of 60 articles."""
    events = spark.createDataFrame(
        [(c, f"new{a}", "share" if (a + c) % 3 else "open") for c in range(1, 9) for a in range(60) if (a * c) % 5 < 3],
        "client_id long, article_id string, action string",
    )
    links = spark.createDataFrame([(1, f"new{a}") for a in range(48)] + [(2, "new1")], "client_id long, article_id string")
    suggested, clients, articles = learn.affinity_factors(events, links)
    got = {r.client_id: r["count"] for r in suggested.groupBy("client_id").count().collect()}
    assert got == {c: 10 for c in range(1, 9)}
    assert suggested.join(links, ["client_id", "article_id"]).count() == 0
    assert clients.count() == 8 and articles.count() == 60


def test_ranker_learns_what_clients_open(spark, scratch):
    """Made-up clients open recent articles and dismiss old ones, whatever the rules say."""
    pairs = [(c, f"a{k:02}", k + 1, k / 20) for c in range(40) for k in range(20)]
    ranked = spark.createDataFrame(pairs, "client_id long, article_id string, rank long, recency double")
    ranked = ranked.withColumns({f: F.lit(1.0) for f in learn.RANK_FEATURES if f != "recency"})
    events = spark.createDataFrame([(c, a, "open" if r > 0.5 else "dismiss") for c, a, _, r in pairs if c % 2], "client_id long, article_id string, action string")
    ranking, metrics = learn.feedback_ranker(StageStore(spark, scratch).write(ranked, "ranked"), events)
    assert metrics.head()["heldout_auc"] > 0.99
    best = ranking.where("client_id = 0").orderBy("learned_rank").collect()
    assert [r.article_id for r in best] == [f"a{k:02}" for k in reversed(range(20))]


def test_reliable_sources_are_those_that_clients_and_editors_agree_with(spark):
    """Made-up sources of equal volume: the good one is opened and judged right, the bad one neither."""
    sources = spark.createDataFrame([(s, 100, 0.5) for s in ("good", "bad", "unknown")], "source string, source_count long, source_reliability double")
    events = spark.createDataFrame([(s, "open" if s == "good" else "dismiss") for s in ("good", "bad") for _ in range(50)], "source string, action string")
    judged = spark.createDataFrame([(s, s == "good") for s in ("good", "bad") for _ in range(20)], "source string, _agree boolean")
    rows = learn.source_reliability_learned(sources, events, judged).collect()
    score = {r.source: r.learned_reliability for r in rows}
    assert len(rows) == 3 and score["good"] > score["unknown"] > score["bad"]


def test_best_articles_equal_brute_force_and_few_are_scored(spark, monkeypatch):
    """Made-up vectors: some all zero, client 1 linked to half of the articles, client 2 to all but three."""
    pick = np.random.default_rng(5)
    vectors = lambda n: np.round(pick.random((n, 4)) ** 6 * (pick.random((n, 1)) > 0.1), 3).astype("f4")
    c, a = vectors(50), vectors(3000)
    table = lambda m, f: spark.createDataFrame([(f(i), v.tolist()) for i, v in enumerate(m)], f"{'client_id long' if f is int else 'article_id string'}, features array<float>")
    linked = {(1, f"new{i}") for i in range(0, 3000, 2)} | {(2, f"new{i}") for i in range(3, 3000)}
    links = spark.createDataFrame(sorted(linked), "client_id long, article_id string")
    visited = []
    whole = suggest._scored
    monkeypatch.setattr(suggest, "_scored", lambda visits, *more: whole(visited.append(write_scratch(visits, "visits")) or visited[-1], *more))
    got = suggest.best_unlinked(table(c, int), table(a, lambda i: f"new{i}"), links, 5).collect()
    for i, scores in enumerate(c @ a.T):
        mine = sorted((r for r in got if r.client_id == i), key=lambda r: r["rank"])
        expected = sorted((s for k, s in enumerate(scores) if (i, f"new{k}") not in linked), reverse=True)[:5]
        assert [r.affinity for r in mine] == pytest.approx(expected, abs=1e-5)
        assert len({r.article_id for r in mine}) == len(mine) and not linked & {(i, r.article_id) for r in mine}
        assert [r.affinity for r in mine] == pytest.approx([scores[int(r.article_id[3:])] for r in mine], abs=1e-5)
    blocks = 3000 // 64 + 1
    ordinary = sum(len(set(r.clients) - {2}) for v in visited for r in v.collect())
    assert ordinary < 49 * blocks / 2
