"""Jobs whose exact rows are open, tested against brute force or their laws."""

import math
import re

import pytest
from pyspark.sql import functions as F

from newsrank import config, jobs
from newsrank.operators import reports
from newsrank.operators.clean import clean_articles, clean_companies, clean_links
from newsrank.operators.feedback import clean_feedback
from newsrank.sources.tables import Inputs


def test_regex_mentions_match_python_re(spark, small_dir):
    i = Inputs(spark, small_dir)
    got = {(r.client_id, r.article_id): tuple(r[2:]) for r in jobs.pair_mention_counts_regex(spark, small_dir).collect()}
    companies = {r.client_id: r for r in clean_companies(i.companies).collect()}
    articles = {r.article_id: r for r in clean_articles(i.news_articles).collect()}

    def count(term, text):
        if not term:
            return 0
        try:
            return len(list(re.finditer(term, text, re.IGNORECASE)))
        except re.error:
            return 0

    for link in clean_links(i.client_news, i.companies, i.news_articles).collect():
        c, a = companies[link.client_id], articles[link.article_id]
        expect = tuple(
            count(term, text)
            for term in (c.match_name, c.subsector, c.industry_group)
            for text in (a.title_text, a.body_text)
        )
        assert got[(link.client_id, link.article_id)] == expect


def within(estimate, exact):
    return estimate == exact if exact <= 10 else abs(estimate - exact) <= 0.05 * exact


def test_approx_clients_per_source(spark, small_dir):
    i = Inputs(spark, small_dir)
    links = clean_links(i.client_news, i.companies, i.news_articles)
    exact = {
        r.source: r.n
        for r in links.join(clean_articles(i.news_articles), "article_id")
        .where(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.countDistinct("client_id").alias("n"))
        .collect()
    }
    got = {r.source: r.clients_estimate for r in jobs.approx_clients_per_source(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(within(got[s], exact[s]) for s in exact)


def test_approx_daily_active_clients(spark, small_dir):
    events = clean_feedback(Inputs(spark, small_dir).client_feedback)
    exact = {r.day: r.n for r in events.groupBy(F.to_date("event_time").alias("day")).agg(F.countDistinct("client_id").alias("n")).collect()}
    got = {r.day: r.clients_estimate for r in jobs.approx_daily_active_clients(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(within(got[d], exact[d]) for d in exact)


def test_approx_quantiles_are_within_rank_tolerance(spark, small_dir):
    r = jobs.recommender(spark, small_dir, "quantile-test")
    kept = reports.kept(r.categorized)
    n = kept.count()
    got = jobs.approx_topic_index_quantiles(spark, small_dir).collect()
    assert len(got) == 3 * len(config.DEFAULT.topics)
    for row in got:
        values = sorted(x[0] for x in kept.select(f"{row.topic}_index").collect())
        target = math.ceil(row.q * n)
        positions = [p + 1 for p, v in enumerate(values) if v == row.value]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_stratified_sample_counts(spark, small_dir):
    n = 5
    r = jobs.recommender(spark, small_dir, "sample-test")
    sizes = {x.category: x["count"] for x in r.categorized.groupBy("category").count().collect()}
    sample = reports.stratified_sample(r.categorized, n=n, seed=3)
    got = {x.category: x["count"] for x in sample.groupBy("category").count().collect()}
    assert got == {c: min(n, k) for c, k in sizes.items()}
    assert sample.count() == sample.select("client_id", "article_id").distinct().count()


def test_ranking_preview_is_part_of_the_ranking(spark, small_dir):
    preview = jobs.ranking_preview(spark, small_dir)
    ranked = jobs.ranked_pairs(spark, small_dir).select(preview.columns)
    assert preview.count() == min(300, ranked.count())
    assert preview.exceptAll(ranked).count() == 0
