"""News stories: all articles that print the same text, whoever prints them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank import config
from newsrank.operators.graph import connected_components
from newsrank.operators.similarity import similar_classes, text_classes
from newsrank.sources.scratch import write_scratch


def article_stories(articles: DataFrame, threshold: float = 0.7) -> DataFrame:
    """(article_id, story_id) of every article.

    Articles whose bodies are at least ``threshold`` alike are copies, and a
    story is all that copies connect, named by its smallest article id. Short
    bodies have no copies and are stories of their own. With 40 bands of 4
    rows, a pair right at the threshold of 0.7 is missed once in 50,000 times.
    """
    classes = text_classes(articles)
    links = similar_classes(classes, threshold, bands=40, rows=4).select(F.col("class_a").alias("a"), F.col("class_b").alias("b"))
    groups = connected_components(links).withColumnRenamed("node", "text_class")
    grouped = classes.select("article_id", "text_class").join(groups, "text_class", "left")
    grouped = grouped.select("article_id", F.coalesce("component", "text_class").alias("text_group"))
    names = grouped.groupBy("text_group").agg(F.min("article_id").alias("story_id"))
    named = write_scratch(grouped.join(names, "text_group").select("article_id", "story_id"), "stories")
    return articles.select("article_id").join(named, "article_id", "left").select("article_id", F.coalesce("story_id", "article_id").alias("story_id"))


def client_media_report(categorized: DataFrame, articles: DataFrame) -> DataFrame:
    """Per client and story that names it: the story's articles, outlets and dates.

    ``categorized`` are categorised pairs, ``articles`` all cleaned articles of
    all crawls. A story names a client if any of its articles concerns it.
    """
    stories = write_scratch(article_stories(articles), "article-stories")
    figures = articles.select("article_id", "source", "article_date").join(stories, "article_id").groupBy("story_id").agg(
        F.count(F.lit(1)).alias("articles"), F.count_distinct("source").alias("outlets"),
        F.min("article_date").alias("first_date"), F.max("article_date").alias("last_date"),
    )
    named = categorized.where(F.col("participation") == config.CLIENT).join(stories, "article_id").select("client_id", "story_id").distinct()
    return named.join(figures, "story_id").select("client_id", "story_id", "articles", "outlets", "first_date", "last_date")
