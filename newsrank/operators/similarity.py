"""Near-duplicate articles: MinHash signatures and LSH banding in Spark.

Each body of at least ``min_words`` words becomes the set of its 5-word
shingles, each hashed to 64 bits. A signature of ``bands * rows`` minimum
hashes is cut into bands; articles sharing any band bucket become candidate
pairs, and only candidates get their exact Jaccard index computed from the
two shingle sets. Articles with the same shingle set are compared as one text.
With 20 bands of 5 rows a pair of similarity 0.9 is a
candidate with probability above 0.9999 and one of 0.7 with probability
0.975, while a pair of 0.3 is one with probability 0.05, so the work grows
with the number of similar pairs, not with the square of the articles.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.operators.sketches import WORD_PATTERN
from newsrank.sources.scratch import write_scratch


def shingle_sets(articles: DataFrame, size: int = 5, min_words: int = 50) -> DataFrame:
    """(article_id, shingles): distinct 64-bit hashes of the ``size``-word
    shingles of bodies with at least ``min_words`` words."""
    words = articles.select(
        "article_id", F.regexp_extract_all(F.lower("body_text"), F.lit(WORD_PATTERN), 0).alias("w")
    ).where(F.size("w") >= min_words).withColumn("w", F.transform("w", lambda word: F.xxhash64(word)))
    shingles = F.transform(
        F.sequence(F.lit(0), F.size("w") - size), lambda i: F.xxhash64(*[F.get("w", i + k) for k in range(size)])
    )
    return words.select("article_id", F.array_distinct(shingles).alias("shingles"))


def text_classes(articles: DataFrame) -> DataFrame:
    """(article_id, text_class, shingles): articles with equal shingle sets
    share a class. Written once, since several steps read it."""
    ordered = F.sort_array("shingles")
    key = F.concat_ws("-", F.xxhash64(ordered), F.xxhash64(F.lit(1), ordered))  # 128 bits
    return write_scratch(shingle_sets(articles).withColumn("text_class", key), "shingles")


def candidate_pairs(sets: DataFrame, bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs (class_a < class_b) sharing at least one LSH band bucket.

    Shingles are random numbers already, so each hash function only flips a
    random choice of their bits. The signature is one minimum per function over
    the exploded shingles: plain aggregates run in generated code and combine
    each text's shingles before the shuffle.
    """
    flips = random.Random(0)
    exploded = sets.select("text_class", F.explode("shingles").alias("h"))
    signed = exploded.groupBy("text_class").agg(
        *[F.min(F.col("h").bitwiseXOR(flips.getrandbits(63))).alias(f"_m{k}") for k in range(bands * rows)]
    )
    keys = [F.xxhash64(F.lit(b), *[F.col(f"_m{b * rows + j}") for j in range(rows)]) for b in range(bands)]
    buckets = signed.select("text_class", F.posexplode(F.array(*keys)).alias("band", "bucket"))
    left, right = (buckets.withColumnRenamed("text_class", f"class_{side}") for side in "ab")
    pairs = left.join(right, ["band", "bucket"]).where(F.col("class_a") < F.col("class_b"))
    return pairs.select("class_a", "class_b").distinct()


def similar_classes(classes: DataFrame, threshold: float = 0.7, bands: int = 20, rows: int = 5) -> DataFrame:
    """(class_a, class_b, similarity): different texts whose shingle sets have a
    Jaccard index of at least ``threshold``. Each text is compared once, however
    many articles print it."""
    # One shuffle by class serves the signatures and both sides of the comparison.
    sets = classes.groupBy("text_class").agg(F.first("shingles").alias("shingles"))
    joined = candidate_pairs(sets, bands, rows)
    for side in "ab":
        joined = joined.join(sets.toDF(f"class_{side}", f"_{side}"), f"class_{side}")
    shared = F.size(F.array_intersect("_a", "_b"))
    jaccard = (shared / (F.size("_a") + F.size("_b") - shared)).cast("double")
    return joined.select("class_a", "class_b", jaccard.alias("similarity")).where(F.col("similarity") >= threshold)


def near_duplicates(articles: DataFrame, threshold: float = 0.7, bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs of different articles whose shingle sets have a Jaccard index of
    at least ``threshold``, with that exact index."""
    classes = text_classes(articles)
    same = classes.select(F.col("text_class").alias("class_a"), F.col("text_class").alias("class_b"), F.lit(1.0).alias("similarity"))
    links = same.distinct().unionByName(similar_classes(classes, threshold, bands, rows))
    members = classes.select("article_id", "text_class")
    pairs = links.join(members.toDF("_x", "class_a"), "class_a").join(members.toDF("_y", "class_b"), "class_b")
    # Within a class both orders of a pair occur; between classes, one of them.
    kept = pairs.where((F.col("class_a") != F.col("class_b")) | (F.col("_x") < F.col("_y")))
    return kept.select(F.least("_x", "_y").alias("article_a"), F.greatest("_x", "_y").alias("article_b"), "similarity")


def source_duplicate_share(articles: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Per source: its articles, those nearly equal to an article of another
    source, and their share. Articles without a source are left out.

    An article is such a copy exactly if the first or the last source, in
    sorted order, among all texts similar to its own differs from its source.
    So two sources per text are enough and no pairs of articles are made.
    """
    sourced = articles.where(F.col("source").isNotNull())
    classes = text_classes(sourced)
    printed = classes.select("article_id", "text_class").join(sourced.select("article_id", "source"), "article_id")
    by_class = printed.groupBy("text_class").agg(F.min("source").alias("_first"), F.max("source").alias("_last"))
    links = similar_classes(classes, threshold).select("class_a", "class_b")
    around = links.union(links.select("class_b", "class_a")).toDF("text_class", "_other")
    others = around.join(by_class.withColumnRenamed("text_class", "_other"), "_other").select(*by_class.columns)
    reach = by_class.unionByName(others).groupBy("text_class").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    copied = (F.col("_first") != F.col("source")) | (F.col("_last") != F.col("source"))
    copies = printed.join(reach, "text_class").where(copied).groupBy("source").agg(F.count(F.lit(1)).alias("_copies"))
    totals = sourced.groupBy("source").agg(F.count(F.lit(1)).alias("articles")).join(copies, "source", "left")
    duplicates = F.coalesce("_copies", F.lit(0))
    return totals.select("source", "articles", duplicates.alias("duplicates"), (duplicates / F.col("articles")).alias("share"))
