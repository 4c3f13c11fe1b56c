from pyspark.sql import functions as F

from newsrank import config
from newsrank.operators.clean import clean_articles
from newsrank.plans.live import LiveDeliverables
from newsrank.plans.recommend import Recommender
from newsrank.schemas import NEWS_ARTICLES
from newsrank.sources.store import StageStore
from newsrank.sources.tables import Inputs
from newsrank.streaming.articles import resolve, winning_changes

NAMES = ("categorization_deliverable", "recommendation_deliverable")


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_every_batch_leaves_the_result_of_a_full_run(spark, scratch, small_dir):
    inputs = Inputs(spark, small_dir)
    feed = inputs.article_updates
    # Old changes come after newer ones, and every fifth comes twice.
    batches = [feed.where("update_id % 2 = 1"), feed.where("update_id % 2 = 0 or update_id % 5 = 0")]
    live = LiveDeliverables(inputs, StageStore(spark, scratch), config.DEFAULT)
    live.prepare()
    seen = feed.where("false")
    base = clean_articles(inputs.news_articles)
    for k, batch in enumerate([None, *batches, batches[1]]):
        if batch is not None:
            number = min(k, 2) - 1  # the last batch runs again, as after a stop
            live.apply(batch, number)
            seen = seen.union(batch)
        merged = resolve(base, winning_changes(seen)).select(*NEWS_ARTICLES.fieldNames())
        full = Recommender(inputs.replace(news_articles=merged))
        for name in NAMES:
            assert rows(live.deliverable(name)) == rows(getattr(full, name))


def test_a_batch_that_stopped_part_way_is_not_seen(spark, scratch, small_dir, monkeypatch):
    inputs = Inputs(spark, small_dir)
    live = LiveDeliverables(inputs, StageStore(spark, scratch), ranked=False)
    live.prepare()
    before = rows(live.deliverable(NAMES[0]))
    gone = before[0][2]
    deletion = inputs.article_updates.limit(1).withColumns({"article_id": F.lit(gone), "op": F.lit("delete")})
    with monkeypatch.context() as stopped:
        stopped.setattr(live.store, "commit", lambda name, *rest: 1 / 0 if name == "batch" else StageStore.commit(live.store, name, *rest))
        try:
            live.apply(deletion, 0)
        except ZeroDivisionError:
            pass
    assert rows(live.deliverable(NAMES[0])) == before
    live.apply(deletion, 0)
    assert rows(live.deliverable(NAMES[0])) == [r for r in before if r[2] != gone]
