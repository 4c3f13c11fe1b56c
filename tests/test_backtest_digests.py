import datetime as dt

from pyspark.sql import functions as F

from newsrank import config, jobs
from newsrank.functions.dates import parse_compact_date
from newsrank.operators.backtest import dated_scores
from newsrank.operators.feedback import clean_feedback
from newsrank.plans.digests import ClientDigests
from newsrank.plans.recommend import Recommender
from newsrank.sources.tables import Inputs


def best(df):
    """Each client's pairs, best first, with their scores."""
    rows = sorted(df.collect(), key=lambda r: (r.client_id, -r.score, -r.own_topic_percentile, r.article_id))
    return [(r.client_id, r.article_id, round(r.score, 9)) for r in rows]


def test_scores_of_a_past_date_equal_a_run_on_the_articles_of_then(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    days = [dt.date(2022, 6, 1), dt.date(2022, 7, 4), dt.date(2022, 8, 15)]
    past = dated_scores(Recommender(inputs).categorized, days)
    for day in days:
        then = inputs.news_articles.where(parse_compact_date("end_date") <= F.lit(day))
        # One row per article first, as the run on all articles picks it.
        kept = jobs.clean_articles(spark, small_dir).where(F.col("article_date") <= F.lit(day)).select(*inputs.news_articles.columns)
        assert kept.count() <= then.count()
        run = Recommender(inputs.replace(news_articles=kept), config.DEFAULT.with_(as_of=day)).ranked
        assert best(past.where(F.col("run_date") == F.lit(day))) == best(run)


def test_backtest_of_dates_without_articles(spark, small_dir):
    got = jobs.recommendation_backtest(spark, small_dir, ("1990-01-01", "2022-08-01")).orderBy("run_date").collect()
    assert tuple(got[0]) == (dt.date(1990, 1, 1), 0, 0, 0, None, 0, 0, None)
    assert got[1].all_pairs >= got[1].top_pairs > 0 and got[1].clients <= got[1].top_pairs <= 3 * got[1].clients


def test_digests_hold_the_best_articles_that_are_new_to_the_client(spark, scratch, small_dir):
    inputs = Inputs(spark, small_dir)
    r = Recommender(inputs)
    events = clean_feedback(inputs.client_feedback)
    digests = ClientDigests(spark, scratch, r.categorized, events)
    days = [dt.date(2022, 9, d) for d in (1, 2, 3)]
    sent, want = set(), []
    reactions = [(e.client_id, e.article_id, e.event_time) for e in events.collect()]
    for day in days:
        digests.run(day)
        known = sent | {(c, a) for c, a, at in reactions if at < dt.datetime.combine(day, dt.time())}
        places = {}
        for row in sorted(r.at(day).ranked.collect(), key=lambda row: (row.client_id, row.rank)):
            if (row.client_id, row.article_id) not in known and places.get(row.client_id, 0) < 3:
                places[row.client_id] = places.get(row.client_id, 0) + 1
                sent.add((row.client_id, row.article_id))
                score = None if row.score is None else round(row.score, 9)
                want.append((day, row.client_id, places[row.client_id], row.article_id, row.category, score))

    def stored():
        return sorted((*tuple(row)[:5], None if row.score is None else round(row.score, 9)) for row in digests.sent().collect())

    assert stored() == sorted(want)
    digests.run(days[1])
    assert stored() == sorted(want)
