"""Reading sessions and trending articles from client feedback."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrank.operators.ranking import previous_within, running_total
from newsrank.sources.scratch import write_scratch


def feedback_sessions(events: DataFrame, gap_minutes: int = 30, by: Sequence[str] = ("client_id",)) -> DataFrame:
    """Per client, runs of events at most ``gap_minutes`` apart (a gap of
    exactly ``gap_minutes`` continues the session): start, end (last event +
    gap), events and distinct articles.

    With more columns in ``by``, a session also ends where one of them changes.

    Sessions are numbered with a distributed previous-event lookup and a
    distributed running count, so a client with a large share of all events
    is still split across tasks.
    """
    gap = gap_minutes * 60 * 1_000_000
    timed = events.select(*by, "event_id", "article_id", "event_time").withColumn(
        "_t", F.unix_micros("event_time")
    )
    with_prev = previous_within(timed, by, ["_t", "event_id"], "_t", "_prev_t")
    starts = with_prev.withColumn(
        "_start", (F.col("_prev_t").isNull() | (F.col("_t") - F.col("_prev_t") > gap)).cast("long")
    )
    numbered = running_total(
        starts, by, [F.col("_t").asc(), F.col("event_id").asc()], "_before", weight=F.col("_start")
    ).withColumn("_session", F.col("_before") + F.col("_start"))
    return numbered.groupBy(*by, "_session").agg(
        F.min("event_time").alias("session_start"),
        (F.max("event_time") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("article_id").alias("articles"),
    ).drop("_session")


SESSION = ["client_id", "session_start", "session_end", "events", "articles"]


def _near_midnight(gap_minutes: int) -> Column:
    """Whether a piece may continue on the UTC day before or after."""
    day = 86_400_000_000
    midnight = F.unix_date("day").cast("long") * day
    opens = F.unix_micros("session_start") <= midnight + gap_minutes * 60_000_000
    return opens | (F.unix_micros("session_end") >= midnight + day)


def session_pieces(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions cut at midnight (UTC), so that each depends on one day's events alone."""
    return feedback_sessions(events, gap_minutes, ["client_id", "day"])


def midnight_articles(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(client_id, day, session_start, article_id): the distinct articles of the
    pieces that may continue on another day."""
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    timed = events.withColumns({"session_start": F.col("event_time"), "session_end": F.col("event_time") + gap})
    late = timed.where(_near_midnight(gap_minutes)).select("client_id", "day").distinct()
    own = events.join(late, ["client_id", "day"], "left_semi")
    pieces = session_pieces(own, gap_minutes).where(_near_midnight(gap_minutes)).select("client_id", "day", "session_start", "session_end")
    inside = (F.col("event_time") >= F.col("session_start")) & (F.col("event_time") <= F.col("session_end") - gap)
    return own.join(pieces, ["client_id", "day"]).where(inside).select("client_id", "day", "session_start", "article_id").distinct()


def joined_sessions(pieces: DataFrame, articles: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Whole sessions: pieces on both sides of a midnight joined where the gap
    between them is short enough. Most pieces are far from it and stay as they are."""
    near = pieces.where(_near_midnight(gap_minutes)).withColumns(
        {"_from": F.unix_micros("session_start"), "_to": F.unix_micros("session_end")}
    )
    previous = previous_within(near, ["client_id"], ["_from"], "_to", "_before")
    opened = previous.withColumn("_opens", (F.col("_before").isNull() | (F.col("_from") > F.col("_before"))).cast("long"))
    numbered = running_total(opened, ["client_id"], [F.col("_from").asc()], "_n", weight=F.col("_opens"))
    numbered = write_scratch(numbered.withColumn("_n", F.col("_n") + F.col("_opens")), "midnight-sessions")
    read = numbered.select("client_id", "session_start", "_n").join(articles.drop("day"), ["client_id", "session_start"])
    read = read.groupBy("client_id", "_n").agg(F.count_distinct("article_id").alias("articles"))
    whole = numbered.groupBy("client_id", "_n").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events")
    )
    return pieces.where(~_near_midnight(gap_minutes)).select(*SESSION).union(whole.join(read, ["client_id", "_n"]).select(*SESSION))


def trending_articles(events: DataFrame, k: int = 5, hours: int = 24) -> DataFrame:
    """Top ``k`` most-opened articles of every sliding ``hours``-hour window
    starting on a whole UTC hour (ties by article id).

    Each open belongs to ``hours`` windows; opens are counted per window and
    article, and the per-window top-k is cut inside every task before the
    shuffle, so a busy window never moves whole.
    """
    opens = events.where(F.col("action") == "open")
    windows = opens.select(F.window("event_time", f"{hours} hours", "1 hour").start.alias("window_start"), "article_id")
    counted = windows.groupBy("window_start", "article_id").agg(F.count(F.lit(1)).alias("opens"))
    order = Window.partitionBy("window_start").orderBy(F.desc("opens"), "article_id")
    return (
        counted.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("window_start", F.col("rank").cast("int").alias("rank"), "article_id", "opens")
    )
