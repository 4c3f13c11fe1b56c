"""Client terms matched as regular expressions, as the first prototype did.

The prototype treated client names and sector words as Python regular
expressions (dots match anything, no word boundaries, case ignored). Java and
Python regex dialects differ, and a term may not even be a valid pattern, so
this variant counts with Python's ``re`` in a vectorised pandas UDF: each
Arrow batch is counted in one call, with each distinct term compiled once per
batch. Invalid patterns and null or empty terms count 0.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from newsrank.operators.counts import MENTION_TERMS, TEXT_FIELDS, mention_count_columns


@pandas_udf(T.IntegerType())
def python_regex_count(text: pd.Series, term: pd.Series) -> pd.Series:
    compiled: dict = {}

    def count(t, p):
        if p is None or p == "" or t is None:
            return 0
        if p not in compiled:
            try:
                compiled[p] = re.compile(p, re.IGNORECASE)
            except re.error:
                compiled[p] = None
        rx = compiled[p]
        return 0 if rx is None else sum(1 for _ in rx.finditer(t))

    return pd.Series([count(t, p) for t, p in zip(text, term)], dtype="int32")


def pair_mention_counts_regex(links: DataFrame, companies: DataFrame, articles: DataFrame) -> DataFrame:
    """Like pair_mention_counts, with each client term used as a Python regex."""
    terms = companies.select("client_id", *[src for _, src in MENTION_TERMS])
    texts = articles.select("article_id", "title_text", "body_text")
    pairs = links.join(terms, "client_id").join(texts, "article_id")
    counted = pairs.select(
        "client_id",
        "article_id",
        *[
            python_regex_count(F.col(text), F.col(src)).alias(f"{p}_{f}_hits")
            for p, src in MENTION_TERMS
            for f, text in TEXT_FIELDS
        ],
    )
    return counted.select("client_id", "article_id", *mention_count_columns())
