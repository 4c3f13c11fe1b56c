"""Declared schemas of the input tables.

Inputs are always read with these schemas, never inferred, so a file with a
drifted column type fails at read time instead of producing wrong counts.
"""

from pyspark.sql import types as T

COMPANIES = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("client_name", T.StringType()),
        T.StructField("subsector", T.StringType()),
        T.StructField("industry_division", T.StringType()),
        T.StructField("industry_group", T.StringType()),
        T.StructField("industry_class", T.StringType()),
    ]
)

NEWS_ARTICLES = T.StructType(
    [
        T.StructField("article_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

CLIENT_NEWS = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("article_id", T.StringType()),
    ]
)

TOPIC_LEXICON = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("terms", T.ArrayType(T.StringType())),
    ]
)

ARTICLE_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

PAIR_LABELS = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("participation", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("annotator", T.StringType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]
)

CLIENT_FEEDBACK = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
    ]
)

# Table name -> declared schema, for every input the jobs read.
INPUTS = {
    "companies": COMPANIES,
    "news_articles": NEWS_ARTICLES,
    "client_news": CLIENT_NEWS,
    "topic_lexicon": TOPIC_LEXICON,
    "article_updates": ARTICLE_UPDATES,
    "pair_labels": PAIR_LABELS,
    "client_feedback": CLIENT_FEEDBACK,
    "wire_articles": NEWS_ARTICLES,
}
