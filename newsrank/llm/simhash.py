"""Near-duplicate documents by SimHash, found with multi-index hashing.

A 64-bit fingerprint is cut into two segments, each with a table from the
segment's value to the fingerprints that have it. If two fingerprints differ in
at most three bits, one of their segments differs in at most one. So every
fingerprint looks up the small ball of values around each of its segments, and
what it meets there is compared in full.

A segment value that very many fingerprints share, as in a large group of edited
copies, would be expanded into all their pairs. Fingerprints that come near such
a value meet at whole fingerprints between them instead: each enumerates those
within half the distance, and all that meet at one link to a single one of them.
That loses no connection either, and no group grows with the corpus.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.llm.texts import map_texts, words
from newsrank.operators.graph import connected_components
from newsrank.sources.scratch import write_scratch

SEGMENTS = (range(0, 32), range(32, 64))
#: Fingerprints that may share a segment value before they meet at whole fingerprints.
SHARED = 64
SEED = 42
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of the word shingles of ``text``; 0 without a word."""
    from xxhash import xxh64_intdigest

    found = words(text.lower())  # bytes.lower changes A-Z alone
    if not found:
        return 0
    size = min(shingle_words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(found) - size + 1)
    set_in = sum(
        np.unpackbits(hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        for i in range(0, len(hashes), BLOCK)
    )
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(
    docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text", with_text_hash: bool = False
) -> DataFrame:
    """(doc_id, fingerprint) of every document, with ``text_hash`` if asked for."""

    def rows(ids, texts, *more):
        return [(i, fingerprint(t, shingle_words), *m) for i, t, *m in zip(ids, texts, *more)]

    more = [F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_hash")] * with_text_hash
    schema = f"{id_col} long, fingerprint long" + ", text_hash long" * with_text_hash
    return map_texts(docs, rows, schema, id_col, text_col, *more)


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def ball(places: range, radius: int) -> list[int]:
    """All changes of at most ``radius`` bits among ``places``, as masks."""
    return [signed(sum(1 << b for b in bits)) for n in range(radius + 1) for bits in combinations(places, n)]


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between the ``first`` ids of different fingerprints, at most
    ``max_bits`` (up to 3) apart: enough to connect all that are, not all pairs."""
    if not 0 <= max_bits < 2 * len(SEGMENTS):
        raise ValueError(f"max_bits must be from 0 to {2 * len(SEGMENTS) - 1}")

    def keys(radius: int) -> DataFrame:
        """(segment, value, fingerprint, first) for the values within ``radius`` of each segment."""
        near = []
        for k, places in enumerate(SEGMENTS):
            value = F.col("fingerprint").bitwiseAND(signed(sum(1 << b for b in places)))
            near += [F.struct(F.lit(k).alias("segment"), value.bitwiseXOR(change).alias("value")) for change in ball(places, radius)]
        return prints.select(F.explode(F.array(*near)).alias("key"), "fingerprint", "first").select("key.*", "fingerprint", "first")

    key = ["segment", "value"]
    table = keys(0)
    sizes = table.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    crowded = write_scratch(sizes.where(F.col("n") > SHARED).select(*key, F.lit(True).alias("crowded")), "crowded")
    # A crowded value is one row of the table without a fingerprint.
    listed = table.join(crowded, key, "left_anti").select(*key, F.col("fingerprint").alias("met"), F.col("first").alias("b"))
    rows = listed.unionByName(crowded.select(*key), allowMissingColumns=True)
    # Spark judges the exploded keys by the file they come from, which is dozens
    # of times smaller, and would gather them on the driver for a broadcast.
    met = write_scratch(
        keys(max_bits // len(SEGMENTS)).hint("merge").join(rows, key)
        .where(F.col("met").isNull() | F.bit_count(F.col("met").bitwiseXOR(F.col("fingerprint"))).between(1, max_bits))
        .select("fingerprint", "first", "met", "b"),
        "met",
    )
    found = met.where("met is not null").select(F.col("first").alias("a"), "b")
    return found.union(_meeting(met.where("met is null").select("fingerprint", "first").distinct(), max_bits))


def _meeting(prints: DataFrame, max_bits: int) -> DataFrame:
    """``close_pairs`` of fingerprints that share segments with very many others.

    Two that are ``max_bits`` apart have a fingerprint between them that one
    reaches with half the changes and the other with the rest. Whatever
    reaches it links to one of those that do so with the smaller half.
    """
    inner = max_bits // 2
    changes = F.explode(F.array(*map(F.lit, ball(range(64), max_bits - inner)))).alias("change")
    keyed = prints.select("first", "fingerprint", changes).withColumn("key", F.col("fingerprint").bitwiseXOR(F.col("change")))
    member = F.struct(F.col("first"), F.col("fingerprint"))
    hub = F.min(F.when(F.bit_count("change") <= inner, member))
    met = keyed.groupBy("key").agg(hub.alias("hub"), F.collect_list(member).alias("all"))
    return (
        met.where("hub is not null and size(all) > 1")
        .select(F.col("hub.first").alias("a"), F.explode("all.first").alias("b"))
        .where("a <> b")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text",
    with_text_hash: bool = False,
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document, with ``text_hash`` if asked for.

    The component is the smallest id reachable over fingerprints that differ
    in at most ``max_bits`` bits. Texts without a word, null included, have
    fingerprint 0 and link like any other. Rows with a null id stay and never
    name a component unless nothing else can. Only ids and texts are read, so
    other columns may have any name.
    """
    prints = write_scratch(fingerprints(docs, shingle_words, id_col, text_col, with_text_hash), "fingerprints")
    distinct = write_scratch(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "distinct")
    groups = connected_components(close_pairs(distinct.where("first is not null"), max_bits))
    # A few bytes a row in a file are dozens in a broadcast, which the driver has to hold.
    named = distinct.join(groups.hint("merge"), F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(named.hint("merge"), "fingerprint").select(id_col, "fingerprint", "component_id", *["text_hash"] * with_text_hash)


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the smallest id of each group of near duplicates alone.

    Rows with a null id stay, as do all rows of a group that share its smallest
    id. Rows that share any other id are told apart by their texts.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, id_col, text_col, with_text_hash=True)
    copies = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_id"), "text_hash").distinct()
    same = (F.col(id_col) == F.col("_id")) & (F.xxhash64(F.coalesce(text_col, F.lit(""))) == F.col("text_hash"))
    return docs.join(write_scratch(copies, "copies"), same, "left_anti")
