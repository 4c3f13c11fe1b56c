"""Documents that contain passages of a benchmark, found with spaced seeds.

A seed hashes the words at fixed places of a short stretch and ignores the
others, so a replaced word at an ignored place doesn't hide a passage. Seeds
of all documents are joined with those of the benchmark. A hit fixes how the
item lies over the document; the words there are compared one by one, and
some of them may differ.

All work is in DataFrame functions. Seeds carry a document's id, a hash of its
words and a place, so a long text isn't copied for each of them; its words are
joined back where there was a hit.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.sources.scratch import write_scratch

#: Places of a stretch that a seed reads. No place modulo 4 or 5 is read by
#: both, so every fourth or fifth word may be replaced.
MASKS = ((0, 1, 3, 5, 6), (0, 1, 4, 5, 7))
SPAN = 8
#: From this many words on, MASKS find every item that is similar enough.
LONG = 12
NOT_WORDS = r"[^\p{L}\p{M}\p{N}]+"


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters, marks and digits."""
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORDS), lambda w: w != "")
    return F.transform(found, lambda w: F.xxhash64(w))


def short_masks(words: int, alike: float) -> list[tuple[int, ...]]:
    """Masks over a whole item of ``words`` words, one of which avoids all
    replaced words as long as the share ``alike`` is equal.

    The places are dealt into groups, two more than words may be replaced (as
    far as there are places), and each mask leaves out as many groups.
    """
    replaced = words - ceil(words * alike)
    groups = [range(k, words, replaced + 2) for k in range(replaced + 2)]
    return [tuple(sorted(set(range(words)).difference(*left_out))) for left_out in combinations(groups, replaced)]


def _seeds(rows: DataFrame, masks: Sequence[tuple[int, ...]], span: int, kind: int, beyond: int = 0) -> DataFrame:
    """``rows`` with ``at`` and ``seed`` for every seed of the array ``words``,
    which is dropped. Stretches may reach ``beyond`` both ends by some places."""
    edge = F.array_repeat(F.lit(None).cast("long"), beyond)
    rows = rows.withColumn("words", F.concat(edge, "words", edge)) if beyond else rows
    last = F.size("words") - span
    numbered = rows.where(last >= 0).withColumn("n", F.explode(F.sequence(F.lit(0), last * len(masks) + len(masks) - 1)))
    at = F.floor(F.col("n") / len(masks)).cast("int")
    seed = F.when(F.lit(False), F.lit(0).cast("long"))
    for k, mask in enumerate(masks):
        places = [F.get("words", at + F.lit(p)) for p in mask]
        seed = seed.when(F.col("n") % len(masks) == k, F.xxhash64(F.lit(kind), F.lit(k), *places))
    return numbered.withColumn("at", at - beyond).withColumn("seed", seed).drop("n", "words")


def contaminated(
    docs: DataFrame, benchmark: DataFrame, stretch: int = 13, alike: float = 0.8, broadcast_rows: int = 2_000_000,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """(doc_id, item_id, n_words, n_matched, first_word) of every document and
    item that share a passage.

    They do if, in one alignment, of some ``stretch`` words in a row (of the
    whole item if it is shorter) at least the share ``alike`` is equal. The
    row has the best alignment: how many of the item's ``n_words`` words match
    and where in the document it begins, negative if the document starts
    inside the item. Null and empty texts share nothing. Different texts with
    one id are all compared, and their id has the best alignment among them.

    The benchmark's seeds are broadcast up to ``broadcast_rows`` of them (about
    24 bytes each) and shuffled beyond; the work is the same.
    """
    found = _passages(docs, benchmark, stretch, alike, broadcast_rows, id_col, text_col, item_col, item_text_col)
    best = found.groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
    return best.select(
        F.col("doc_id").alias(id_col), "item_id", "best.n_words",
        F.col("best.matched").alias("n_matched"), (-F.col("best.back")).alias("first_word"),
    )


def _passages(
    docs: DataFrame, benchmark: DataFrame, stretch: int, alike: float, broadcast_rows: int,
    id_col: str, text_col: str, item_col: str, item_text_col: str,
) -> DataFrame:
    """(doc_id, text_hash, item_id, best) of all shared passages."""
    items = benchmark.select(F.col(item_col).alias("item_id"), word_hashes(F.col(item_text_col)).alias("words"))
    items = write_scratch(items.where("size(words) > 0").distinct(), "benchmark-items")
    size = F.size("words")
    lengths = [r.n for r in items.where(size < LONG).select(size.alias("n")).distinct().collect()]  # fewer than LONG
    ways = [(size >= LONG, MASKS, SPAN, 0)] + [(size == n, short_masks(n, alike), n, n) for n in lengths]
    known = reduce(DataFrame.union, [_seeds(items.where(which), *how) for which, *how in ways])
    known = known.select("item_id", "seed", F.col("at").alias("item_at")).distinct()
    near = F.broadcast if known.count() <= broadcast_rows else lambda df: df

    text = F.coalesce(text_col, F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    split = texts.withColumn("words", word_hashes(F.col("text"))).drop("text")
    seeds = reduce(DataFrame.union, [_seeds(split, *how, beyond=how[2] - ceil(how[2] * alike)) for _, *how in ways])
    places = seeds.join(near(known), "seed").select("doc_id", "text_hash", "item_id", (F.col("at") - F.col("item_at")).alias("first_word"))
    hits = write_scratch(places.distinct(), "benchmark-hits")
    # Repeated rows have equal words, so one of them speaks for all.
    hit_texts = hits.select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h"))
    there = texts.join(hit_texts, same).groupBy("d", "h").agg(F.any_value("text").alias("text"))
    there = there.select("d", "h", word_hashes(F.col("text")).alias("words"))
    overlaid = (
        hits.join(there, same)
        .join(near(items.select("item_id", F.size("words").alias("n_words"), F.col("words").alias("item"))), "item_id")
        .select(
            "doc_id", "text_hash", "item_id", "n_words", "first_word", "item",
            F.slice("words", F.greatest("first_word", F.lit(0)) + 1, F.col("n_words")).alias("there"),
        )
    )
    skipped = F.greatest(-F.col("first_word"), F.lit(0))
    pairs = F.zip_with(
        F.slice("item", skipped + 1, F.col("n_words")), "there", lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int")
    )
    length = F.least(F.lit(stretch), F.col("n_words"))
    best = F.array_max(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.size("equal") - length + 1, F.lit(1))),
            lambda i: F.aggregate(F.slice("equal", i, length), F.lit(0), lambda total, x: total + x),
        )
    )
    matched = F.aggregate("equal", F.lit(0), lambda total, x: total + x)
    found = overlaid.withColumn("equal", pairs).where(best >= F.ceil(length * F.lit(alike)))
    return found.select(
        "doc_id", "text_hash", "item_id", F.struct(matched.alias("matched"), (-F.col("first_word")).alias("back"), "n_words").alias("best")
    )


def clean_documents(
    docs: DataFrame, benchmark: DataFrame, least_words: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without those that share a passage with ``benchmark``.

    Items under ``least_words`` words are answers and names that any document
    may hold, and so drop none. Rows with a null id stay. Of rows that share an
    id, those go whose own text has a passage.
    """
    found = _passages(docs, benchmark, 13, 0.8, 2_000_000, id_col, text_col, "item_id", "text").where(F.col("best.n_words") >= least_words)
    gone = write_scratch(found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct(), "contaminated")
    same = (F.col(id_col) == F.col("_id")) & (F.xxhash64(F.coalesce(text_col, F.lit(""))) == F.col("_hash"))
    return docs.join(gone, same, "left_anti")
