import datetime as dt

from newsrank.functions.dates import utc_date
from newsrank.operators.sessions import SESSION, feedback_sessions, joined_sessions, midnight_articles, session_pieces

# Made up for the test: minutes after midnight of 1 August, and the article read then.
READ = {
    1: [(1410, "a"), (1439, "b"), (1440, "a"), (1470, "c"), (1501, "d")],  # over midnight, then a gap of 31 minutes
    2: [(1440 + 30, "a"), (1440 + 60, "a"), (1440, "b")],
    3: [(m, f"x{m % 7}") for m in range(1000, 4400, 30)],  # two midnights
    4: [(1410, "a"), (1441, "a")],
    5: [(700, "a"), (730, "b"), (1439, "a"), (2879, "a"), (2880, "b")],
}


def test_pieces_of_days_join_into_the_same_sessions(spark):
    start = dt.datetime(2022, 8, 1)
    rows = [(1000 * c + i, c, a, start + dt.timedelta(minutes=m)) for c, read in READ.items() for i, (m, a) in enumerate(read)]
    events = spark.createDataFrame(rows, "event_id long, client_id long, article_id string, event_time timestamp")
    by_day = events.withColumn("day", utc_date("event_time"))
    got = joined_sessions(session_pieces(by_day), midnight_articles(by_day))
    want = feedback_sessions(events).select(*SESSION)
    assert got.columns == SESSION and sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert want.where("client_id in (1, 3)").count() == 3
