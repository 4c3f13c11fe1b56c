"""Data-quality checks and quarantines of the raw inputs and the lexicon."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrank import config
from newsrank.functions.dates import parse_compact_date
from newsrank.functions.text import NOT_AFTER_WORD, quote_regex, regex_count, term_alternation, url_source
from newsrank.sources.lexicon import lexicon_terms


def overlaps_itself(term: str, plural_endings=config.PLURAL_ENDINGS) -> bool:
    """Whether a whole-word match of ``term`` can begin inside another one."""
    matches = [term + ending for ending in ("", *plural_endings)]
    inner = [m[i:] for m in matches for i in range(1, len(m)) if not (m[i - 1].isalnum() or m[i - 1] == "_")]
    return any(term.startswith(tail) or tail.startswith(term) for tail in inner)


def lexicon_term_hits(articles: DataFrame, topic_lexicon: DataFrame) -> DataFrame:
    """Per lexicon term, matched on its own (whole word, plural endings,
    case-insensitive, literal): articles with a match and total matches.

    One pass over each text cuts out a short piece wherever some term may begin;
    only these pieces are compared with the terms one by one. A term that can
    overlap itself, as "a b a" does, depends on where its last match ended, so
    such terms are counted in the texts themselves. The lexicon is a small
    parameter table, so its patterns are constants built on the driver.
    """
    spark = articles.sparkSession
    listed = lexicon_terms(topic_lexicon).withColumn("key", F.lower("term"))
    terms = sorted({r.key for r in listed.select("key").collect()} - {""})
    alone = [t for t in terms if overlaps_itself(t)]
    pieced = [t for t in terms if t not in alone]
    texts = articles.select("article_id", F.explode(F.array(F.lower("title_text"), F.lower("body_text"))).alias("text"))
    found = [spark.createDataFrame([], "article_id string, key string, n long")]
    if pieced:
        # Terms that begin with another one are found at the shorter one's places.
        starts = [t for t in pieced if not any(t != other and t.startswith(other) for other in pieced)]
        length = max(map(len, pieced)) + max(map(len, config.PLURAL_ENDINGS)) + 1
        begins = "|".join(map(quote_regex, starts))
        pieces = F.regexp_extract_all("text", F.lit(rf"{NOT_AFTER_WORD}(?=(?:{begins}))(?=([\s\S]{{1,{length}}}))"), 1)
        which = [F.when(F.col("piece").rlike("^" + term_alternation([t], ignore_case=False)), F.lit(t)) for t in pieced]
        matched = texts.select("article_id", F.explode(pieces).alias("piece")).select("article_id", F.explode(F.array_compact(F.array(*which))).alias("key"))
        found.append(matched.groupBy("article_id", "key").agg(F.count(F.lit(1)).alias("n")))
    for t in alone:
        n = regex_count("text", term_alternation([t], ignore_case=False)).cast("long")
        found.append(texts.select("article_id", F.lit(t).alias("key"), n.alias("n")).where("n > 0"))
    every = reduce(DataFrame.union, found)
    totals = every.groupBy("key").agg(F.count_distinct("article_id").alias("_articles"), F.sum("n").alias("_matches"))
    return listed.join(totals, "key", "left").select(
        "topic", "term_pos", "term", F.coalesce("_articles", F.lit(0)).alias("articles"), F.coalesce("_matches", F.lit(0)).alias("matches")
    )


def lexicon_overlap(topic_lexicon: DataFrame) -> DataFrame:
    """Lower-cased terms held by more than one lexicon row, with their topics."""
    terms = lexicon_terms(topic_lexicon).withColumn("term", F.lower("term"))
    return (
        terms.groupBy("term")
        .agg(F.sort_array(F.collect_set("topic")).alias("topics"), F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def company_name_collisions(companies: DataFrame) -> DataFrame:
    """Normalised names held by two or more client ids (clean_companies input)."""
    named = companies.where(F.col("match_name").isNotNull() & (F.col("match_name") != ""))
    return (
        named.groupBy("match_name")
        .agg(
            F.sort_array(F.collect_set("client_id")).alias("client_ids"),
            F.count_distinct("client_id").alias("clients"),
        )
        .where(F.col("clients") > 1)
    )


def duplicate_article_versions(news_articles: DataFrame) -> DataFrame:
    """Article ids occurring in more than one row: rows, distinct versions
    (nulls equal) and the longest body. Identical rows are combined first."""
    cols = news_articles.columns
    versions = (
        news_articles.where(F.col("article_id").isNotNull())
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        versions.groupBy("article_id")
        .agg(
            F.sum("_rows").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.max(F.length("body")).alias("longest_body"),
        )
        .where(F.col("rows") > 1)
    )


def bad_article_dates(articles: DataFrame, as_of: dt.date) -> DataFrame:
    """Articles whose date is missing, malformed, in the future, or earlier
    than the start date (first problem that applies)."""
    start = parse_compact_date("start_date")
    problem = (
        F.when(F.col("end_date").isNull(), "missing")
        .when(F.col("article_date").isNull(), "malformed")
        .when(F.col("article_date") > F.lit(as_of), "future")
        .when(start > F.col("article_date"), "start_after_end")
    )
    return articles.select("article_id", "end_date", "start_date", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def bad_article_urls(articles: DataFrame) -> DataFrame:
    """Articles whose URL yields no source: 'missing' or 'no_path'."""
    return articles.where(F.col("source").isNull()).select(
        "article_id", "url", F.when(F.col("url").isNull(), "missing").otherwise("no_path").alias("reason")
    )


def industry_vocabulary(companies: DataFrame) -> DataFrame:
    """Sorted distinct values of the three industry description columns."""
    pooled = companies.select(
        F.explode(F.array("industry_division", "industry_group", "industry_class")).alias("value")
    )
    return pooled.where(F.col("value").isNotNull()).distinct().orderBy("value")


def article_sources(news_articles: DataFrame) -> DataFrame:
    """(article_id, source) of clean_articles without reading the bodies: the
    kept row's url is the smallest url (nulls first), because url is the
    first ordering column of the deduplication."""
    first = news_articles.where(F.col("article_id").isNotNull()).groupBy("article_id").agg(
        F.min(F.struct("url")).alias("_u")
    )
    return first.select("article_id", url_source(F.col("_u.url")).alias("source"))


# The rules that raw inputs are checked against, per table.
INPUT_RULES = {
    "companies": ("null_key", "repeated_key", "null_name"),
    "client_news": ("null_key", "repeated_row", "unknown_client", "unknown_article"),
    "news_articles": ("null_key", "repeated_key", "bad_date", "null_date", "no_source", "null_text"),
    "topic_lexicon": ("repeated_term",),
}


def _broken(df: DataFrame, **rules: Column) -> DataFrame:
    """One row per row of ``df`` and rule it breaks, with how many input rows
    that stands for: each rule is a count, or a condition that counts 1."""
    counts = [F.struct(F.lit(name).alias("rule"), F.coalesce(n.cast("long"), F.lit(0)).alias("violations")) for name, n in rules.items()]
    hit = F.filter(F.array(*counts), lambda r: r["violations"] > 0)
    return df.select("*", F.explode(hit).alias("_hit")).select(*df.columns, "_hit.rule", "_hit.violations")


def _with_repeats(df: DataFrame, key: str) -> DataFrame:
    """Add ``_repeated``: whether the row's key occurs more than once. Only the
    repeated keys are joined back, so no group of equal keys meets in one task."""
    keys = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return df.join(keys.where(F.col("_n") > 1).select(key, F.lit(True).alias("_repeated")), key, "left")


def broken_rows(
    companies: DataFrame, client_news: DataFrame, news_articles: DataFrame, topic_lexicon: DataFrame
) -> dict[str, DataFrame]:
    """Per raw input, its rows that break a rule, with ``rule`` and ``violations``.

    Equal links are one row that stands for all of them; the lexicon has one
    row per term.
    """
    null = {c: F.col(c).isNull() for c in ("client_id", "article_id", "client_name", "end_date")}
    clients = companies.select("client_id").distinct().withColumn("_client", F.lit(True))
    articles = news_articles.select("article_id").distinct().withColumn("_article", F.lit(True))
    links = client_news.groupBy("client_id", "article_id").agg(F.count(F.lit(1)).alias("_n"))
    links = links.join(clients, "client_id", "left").join(articles, "article_id", "left")
    earlier = F.row_number().over(Window.partitionBy(F.lower("term")).orderBy("topic", "term_pos")) - 1
    return {
        "companies": _broken(
            _with_repeats(companies, "client_id"),
            null_key=null["client_id"], repeated_key=F.col("_repeated"), null_name=null["client_name"],
        ).drop("_repeated"),
        "client_news": _broken(
            links,
            null_key=F.when(null["client_id"] | null["article_id"], F.col("_n")),
            repeated_row=F.col("_n") - 1,
            unknown_client=F.when(~null["client_id"] & F.col("_client").isNull(), F.col("_n")),
            unknown_article=F.when(~null["article_id"] & F.col("_article").isNull(), F.col("_n")),
        ).select("client_id", "article_id", "rule", "violations"),
        "news_articles": _broken(
            _with_repeats(news_articles, "article_id"),
            null_key=null["article_id"],
            repeated_key=F.col("_repeated"),
            bad_date=~null["end_date"] & parse_compact_date("end_date").isNull(),
            null_date=null["end_date"],
            no_source=url_source("url").isNull(),
            null_text=F.col("title").isNull() | F.col("body").isNull(),
        ).drop("_repeated"),
        "topic_lexicon": _broken(
            lexicon_terms(topic_lexicon).withColumn("_earlier", earlier), repeated_term=F.col("_earlier") > 0
        ).drop("_earlier"),
    }


def violations(broken: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each rule of each raw input, from ``broken_rows``; 0 where
    a rule is kept."""
    rules = [(table, rule) for table, names in INPUT_RULES.items() for rule in names]
    listed = broken["companies"].sparkSession.createDataFrame(rules, "table_name string, rule string")
    found = reduce(
        DataFrame.unionByName,
        [rows.select(F.lit(table).alias("table_name"), "rule", "violations") for table, rows in broken.items()],
    )
    totals = found.groupBy("table_name", "rule").agg(F.sum("violations").alias("violations"))
    return listed.join(totals, ["table_name", "rule"], "left").fillna(0, ["violations"])
