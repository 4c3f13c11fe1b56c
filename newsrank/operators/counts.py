"""Counting: topic terms per article and client terms per pair.

Topic patterns are constants (one alternation per topic), so each article's
title and body are scanned once per topic with a pattern compiled once per
task. Client terms differ from article to article, so they are counted as
literal substrings on pre-lower-cased text, which needs no regex at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank import config
from newsrank.functions.text import literal_count, regex_count

# (mention column prefix, clean_companies column) for the three client terms.
MENTION_TERMS = (("name", "match_name"), ("sector", "subsector"), ("industry", "industry_group"))
TEXT_FIELDS = (("title", "title_text"), ("body", "body_text"))


def topic_count_columns(settings: config.Settings = config.DEFAULT) -> list[str]:
    return [f"{k}_{f}_hits" for k in settings.topic_keys for f, _ in TEXT_FIELDS]


def mention_count_columns() -> list[str]:
    return [f"{p}_{f}_hits" for p, _ in MENTION_TERMS for f, _ in TEXT_FIELDS]


LOWERED = (("title", "_title_lc"), ("body", "_body_lc"))


def with_lowered_text(articles: DataFrame) -> DataFrame:
    """Add the lower-cased title and body (``_title_lc``, ``_body_lc``), once
    per article, for every later case-insensitive count."""
    if "_body_lc" in articles.columns:
        return articles
    return articles.withColumns({"_title_lc": F.lower("title_text"), "_body_lc": F.lower("body_text")})


def with_topic_counts(
    articles: DataFrame, patterns: dict[str, str], settings: config.Settings = config.DEFAULT
) -> DataFrame:
    """Add ``<topic>_title_hits`` and ``<topic>_body_hits`` for every topic.

    ``articles`` needs ``title_text`` and ``body_text`` (see clean_articles);
    ``patterns`` are those of ``topic_patterns`` (for lower-cased text).
    """
    lowered = with_lowered_text(articles)
    cols = {
        f"{k}_{f}_hits": regex_count(F.col(src), patterns[k])
        for k in settings.topic_keys
        for f, src in LOWERED
    }
    return lowered.withColumns(cols)


def article_topic_counts(
    articles: DataFrame, patterns: dict[str, str], settings: config.Settings = config.DEFAULT
) -> DataFrame:
    """One row per article with the twelve topic counts."""
    return with_topic_counts(articles, patterns, settings).select("article_id", *topic_count_columns(settings))


#: Clients of an article whose terms are counted together.
CLIENTS = 64


def clients_of_articles(pairs: DataFrame, most: int = CLIENTS) -> DataFrame:
    """(article_id, clients): the rows of ``pairs`` packed into arrays, one for
    each article. An article with more than ``most`` clients has several arrays
    of about that size, so that no popular article is gathered in one place."""
    popular = pairs.groupBy("article_id").agg(F.ceil(F.count(F.lit(1)) / most).alias("_parts")).where("_parts > 1")
    part = F.pmod(F.xxhash64("client_id"), F.coalesce("_parts", F.lit(1)))
    client = F.struct(*[c for c in pairs.columns if c != "article_id"])
    dealt = pairs.join(popular, "article_id", "left").withColumn("_part", part)
    return dealt.groupBy("article_id", "_part").agg(F.collect_list(client).alias("clients")).drop("_part")


def with_mention_counts(pairs: DataFrame, articles: DataFrame) -> DataFrame:
    """``pairs`` with the columns of their article and the six client-term counts.

    ``pairs`` carry the client's terms (``match_name``, ``subsector``,
    ``industry_group``), ``articles`` the lower-cased texts (see
    ``with_lowered_text``), which are left out of the result. Clients of one
    article share many terms: each different term is counted once in its texts
    and the counts are handed to every client that has it.
    """
    lowered = lambda c: [F.lower(c[src]) for _, src in MENTION_TERMS]
    terms = F.array_distinct(F.flatten(F.transform("clients", lambda c: F.array(*lowered(c)))))
    count = lambda t: F.struct(*[literal_count(F.col(lc), t, lowered=True).alias(f) for f, lc in LOWERED])
    hits = F.map_from_entries(F.transform(F.filter(terms, lambda t: t != ""), lambda t: F.struct(t, count(t))))
    fields = [c for c in articles.columns if c not in dict(LOWERED).values()]
    counted = clients_of_articles(pairs).join(articles, "article_id").select(*fields, hits.alias("_hits"), "clients")
    each = counted.select(*fields, "_hits", F.explode("clients").alias("_client"))
    columns = {
        f"{p}_{f}_hits": F.coalesce(F.try_element_at("_hits", F.lower(F.col("_client")[src]))[f], F.lit(0))
        for p, src in MENTION_TERMS
        for f, _ in TEXT_FIELDS
    }
    return each.select(*fields, "_client.*", *[c.alias(name) for name, c in columns.items()])


def pair_mention_counts(links: DataFrame, companies: DataFrame, articles: DataFrame) -> DataFrame:
    """One row per clean link with the six mention counts.

    ``links`` are clean links, ``companies`` clean_companies, ``articles``
    clean_articles.
    """
    terms = companies.select("client_id", *[src for _, src in MENTION_TERMS])
    texts = with_lowered_text(articles.select("article_id", "title_text", "body_text")).drop("title_text", "body_text")
    return with_mention_counts(links.join(terms, "client_id"), texts).select("client_id", "article_id", *mention_count_columns())


PAIR_ARTICLE_FIELDS = ["url", "start_date", "end_date", "title"]


def pair_counts(
    links: DataFrame,
    companies: DataFrame,
    articles: DataFrame,
    patterns: dict[str, str],
    settings: config.Settings = config.DEFAULT,
) -> DataFrame:
    """The base table: one row per pair of ``links`` whose client and article
    exist, with client name, article fields, mention counts, topic counts and
    source.

    ``links`` may hold unknown ids (they drop out in the joins); it must be
    distinct. Topic counts are computed once per linked article, before the
    article meets its clients; mention counts right after that join, after which
    the text is dropped, so the body travels through one shuffle only.
    """
    linked = links.select("article_id").distinct()
    counted = with_topic_counts(
        articles.join(linked, "article_id", "left_semi").select(
            "article_id", *PAIR_ARTICLE_FIELDS, "title_text", "body_text", "source"
        ),
        patterns,
        settings,
    ).drop("title_text", "body_text")
    terms = companies.select("client_id", *[src for _, src in MENTION_TERMS])
    pairs = links.select("client_id", "article_id").join(terms, "client_id")
    return with_mention_counts(pairs, counted).select(
        "client_id",
        F.col("match_name").alias("client_name"),
        "article_id",
        *PAIR_ARTICLE_FIELDS,
        *mention_count_columns(),
        *topic_count_columns(settings),
        "source",
    )
