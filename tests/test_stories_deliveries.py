import datetime as dt
import re

from newsrank import jobs
from newsrank.operators import counts, stories
from newsrank.operators.stories import article_stories
from newsrank.plans.deliveries import changes_between, deliver_changes
from newsrank.sources.store import StageStore

DELIVERY = "client_id long, article_id string, participation string, category string, rank long"


def test_changes_turn_one_delivery_into_the_next(spark, scratch):
    old = [(1, "a", "Cliente", "Otra", 1), (1, "b", "Sector", "Otra", 2), (2, "a", "Sector", "Alianzas", 1)]
    new = [(1, "a", "Cliente", "Otra", 1), (1, "c", "Sector", "Otra", 2), (2, "a", "Sector", "Otra", 1)]
    first, second = spark.createDataFrame(old, DELIVERY), spark.createDataFrame(new, DELIVERY)
    want = [(1, "b", "removed", None, None, None, 2), (1, "c", "added", "Sector", "Otra", 2, None), (2, "a", "changed", "Sector", "Otra", 1, 1)]
    assert changes_between(first, first).isEmpty()
    store = StageStore(spark, scratch)
    assert {r.change for r in deliver_changes(store, first, dt.date(2022, 9, 1)).collect()} == {"added"}
    for _ in range(2):  # the same day again gives the same rows
        assert sorted(map(tuple, deliver_changes(store, second, dt.date(2022, 9, 8)).collect())) == want


def test_delta_export_leads_from_the_old_deliverable_to_the_current_one(spark, small_dir):
    before = {(r.client_id, r.article_id): tuple(r)[3:] for r in jobs.recommendation_deliverable(spark, small_dir).collect()}
    now = {(r.client_id, r.article_id): tuple(r)[3:] for r in jobs.stream_recommendation_refresh(spark, small_dir, as_of="2022-09-15").collect()}
    for r in jobs.recommendation_delta_export(spark, small_dir).collect():
        key = r.client_id, r.article_id
        assert r.old_rank == (before[key][2] if key in before else None) and now.get(key) != before.get(key)
        if r.change == "removed":
            del before[key]
        else:
            before[key] = (r.participation, r.category, r.rank)
    assert before == now


def test_delta_export_counts_only_changed_texts_again(spark, small_dir, monkeypatch):
    counted = []
    whole = counts.pair_counts

    def noted(links, companies, articles, *more):
        counted.append({r.article_id for r in articles.select("article_id").collect()})
        return whole(links, companies, articles, *more)

    monkeypatch.setattr(counts, "pair_counts", noted)
    jobs.recommendation_delta_export(spark, small_dir)
    changed = {r.article_id for r in spark.read.parquet(f"{small_dir}/article_updates.parquet").select("article_id").collect()}
    first, second = counted
    assert second and second <= changed and len(second) < len(first)


def shingles(body):
    words = re.findall(r"[^\W_]+", body.lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 50 else set()


def test_stories_equal_all_pairs_compared_one_by_one(spark, small_dir):
    from newsrank.operators.clean import clean_articles
    from newsrank.sources.tables import Inputs

    i = Inputs(spark, small_dir)
    articles = clean_articles(i.news_articles.unionByName(i.wire_articles))
    sets = {r.article_id: shingles(r.body_text) for r in articles.collect()}
    story = {a: a for a in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                alike = sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.7 * len(sets[a] | sets[b])
                if story[b] < story[a] and alike:
                    story[a], changed = story[b], True
    assert {r.article_id: r.story_id for r in article_stories(articles).collect()} == story
    assert len(set(story.values())) < len(story)
    report = jobs.client_media_report(spark, small_dir).collect()
    assert report and all(r.articles == sum(s == r.story_id for s in story.values()) for r in report)


def test_media_report_stores_each_body_once(spark, small_dir, monkeypatch):
    monkeypatch.setattr(stories, "client_media_report", lambda categorized, articles: articles)
    assert jobs.client_media_report(spark, small_dir).columns == ["article_id", "source", "article_date", "body_text"]
