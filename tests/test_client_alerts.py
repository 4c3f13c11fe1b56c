import datetime as dt

from newsrank.operators.clean import clean_companies
from newsrank.schemas import ARTICLE_UPDATES
from newsrank.sources.tables import Inputs
from newsrank.streaming.alerts import ClientAlerts
from newsrank.streaming.sources import run_available, stream_input


def rows(alerts):
    return sorted(map(tuple, alerts.alerts().collect()))


def test_order_of_the_feed_and_restarts_change_nothing(spark, scratch, small_dir):
    inputs = Inputs(spark, small_dir)
    companies, feed = clean_companies(inputs.companies), inputs.article_updates
    late, early = feed.where("update_id % 3 = 0"), feed.where("update_id % 3 > 0 or update_id % 2 = 0")
    early.write.parquet(f"{scratch}/feed/p0")
    whole = ClientAlerts(spark, f"{scratch}/whole", companies)
    run_available(whole.start(stream_input(spark, f"{small_dir}/article_updates.parquet*", "article_updates")))
    stopped = ClientAlerts(spark, f"{scratch}/stopped", companies)
    run_available(stopped.start(stream_input(spark, f"{scratch}/feed/*", "article_updates")))
    late.write.parquet(f"{scratch}/feed/p1")
    again = ClientAlerts(spark, f"{scratch}/stopped", companies)
    run_available(again.start(stream_input(spark, f"{scratch}/feed/*", "article_updates")))
    assert rows(whole) and rows(again) == rows(whole)


def test_keeps_the_first_naming_change_and_counts_each_once(spark, scratch):
    at = lambda hour: dt.datetime(2022, 8, 1, hour)
    change = lambda i, article, op, hour, title, body=None: (i, article, op, at(1), at(hour), "u", None, None, title, body)
    # Made up for the test.
    batches = [
        [change(5, "a", "upsert", 9, "Grupo Sol gana"), change(6, "b", "upsert", 9, None, "sol grupo")],
        [change(4, "a", " UPSERT", 7, "x", "el grupo sol"), change(5, "a", "upsert", 9, "Grupo Sol gana"), change(3, "a", "upsert", 7, "GRUPO SOL")],
        [change(7, "a", "delete", 3, None), change(8, "a", "upsert", 12, "nada")],
    ]
    companies = spark.createDataFrame([(1, "Grupo Sol SA"), (2, "Sol")], "client_id long, client_name string")
    alerts = ClientAlerts(spark, f"{scratch}/alerts", companies)
    assert rows(alerts) == []
    for k, batch in enumerate(batches):
        spark.createDataFrame(batch, ARTICLE_UPDATES).write.parquet(f"{scratch}/feed/p{k}")
        run_available(alerts.start(stream_input(spark, f"{scratch}/feed/*", "article_updates")))
    assert rows(alerts) == [(1, "a", at(7), 3, 3)]
