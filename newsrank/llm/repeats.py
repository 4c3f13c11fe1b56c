"""Removal of passages that occur earlier in the corpus.

Seed and extend. Every document is winnowed: of the short word runs (anchors)
inside each window of ``WINDOW`` words, the one with the lowest hash is kept,
so equal windows keep the same anchor wherever they occur. Documents meet on
equal anchors. Around an anchor, the windows that kept it form a stretch:

* if all documents with the anchor have the same stretch, the match extends
  over all of it, and every document but the first loses it;
* if stretches differ, the match is extended window by window, each compared
  with the earliest document that has the same words.

Matched windows join into maximal repeats, which are cut from the text. Each
comparison is with the first document alone, kept by an aggregate, so a
passage in very many documents costs as many rows as it has copies.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.llm.texts import map_texts, words
from newsrank.sources.scratch import write_scratch

WINDOW = 20
ANCHOR = 6
#: Odd, so that they have an inverse modulo 2**64. Runs of words count as equal
#: if their hashes with both steps are, 128 bits together.
STEPS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def word_hashes(found: list[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))


class WordRuns:
    """64-bit hashes of any run of words, given the hash of each."""

    def __init__(self, hashed: np.ndarray, step: int = STEPS[0]):
        n = len(hashed)
        self.step = np.uint64(step)
        powers = np.full(n + 1, self.step, np.uint64)
        powers[0] = 1
        self.scale = np.full(n + 1, pow(step, -1, 1 << 64), np.uint64)
        self.scale[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.scale, out=self.scale)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashed * powers[:n], out=self.sums[1:])

    def hash(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        mixed = (self.sums[stop] - self.sums[start]) * self.scale[start]
        mixed ^= mixed >> np.uint64(32)
        mixed *= self.step
        return mixed ^ (mixed >> np.uint64(29))

    def windows(self, size: int) -> np.ndarray:
        start = np.arange(len(self.sums) - size)
        return self.hash(start, start + size)


def stretches(text: bytes, window: int, anchor: int) -> list[tuple[int, int, int, int, int]]:
    """(anchor hash, two hashes of the stretch, first window, end of windows) of
    every anchor that winnowing keeps; equal stretches of a text once."""
    found = words(text)
    if len(found) < window:
        return []
    hashed = word_hashes(found)
    runs = WordRuns(hashed)
    anchors = runs.windows(anchor)
    seen = np.lib.stride_tricks.sliding_window_view(anchors, window - anchor + 1)
    kept = np.arange(len(seen)) + seen.argmin(1)
    first = np.flatnonzero(np.diff(kept, prepend=-1))
    end = np.append(first[1:], len(kept))
    stretch = runs.hash(first, end + window - 1) + (kept[first] - first).astype(np.uint64)
    once = np.sort(np.unique(stretch, return_index=True)[1])
    check = WordRuns(hashed, STEPS[1]).hash(first, end + window - 1)
    columns = anchors[kept[first]].view(np.int64), stretch.view(np.int64), check.view(np.int64), first, end
    return list(zip(*(c[once].tolist() for c in columns)))


def text_hash_of(text_col: str) -> Column:
    """Tells different texts apart that share an id."""
    return F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_hash")


def matched_windows(docs: DataFrame, window: int, anchor: int, id_col: str, text_col: str) -> DataFrame:
    """(id, text_hash, first, end): runs of windows that an earlier document has too."""

    def seed(ids, texts, hashes):
        return [(i, h, *s) for i, t, h in zip(ids, texts, hashes) for s in stretches(t, window, anchor)]

    schema = "id long, text_hash long, anchor long, stretch long, check long, first int, end int"
    seeds = map_texts(docs, seed, schema, id_col, text_col, text_hash_of(text_col))
    shared = (
        seeds.groupBy("anchor")
        .agg(
            F.min("id").alias("earliest"), F.max("id").alias("latest"),
            ((F.min("stretch") == F.max("stretch")) & (F.min("check") == F.max("check"))).alias("alike"),
        )
        .where("earliest < latest")
        .drop("latest")
    )
    met = write_scratch(
        seeds.join(shared, "anchor").where("not alike or id > earliest").select("id", "text_hash", "first", "end", "alike"), "anchors"
    )

    def extend(ids, texts, hashes, asked):
        for i, text, text_hash, stretches_ in zip(ids, texts, hashes, asked):
            hashed = word_hashes(words(text))
            window_, check = (WordRuns(hashed, step).windows(window).view(np.int64) for step in STEPS)
            for s in stretches_:
                for at in range(s["first"], s["end"]):
                    yield i, text_hash, int(window_[at]), int(check[at]), at

    differing = met.where("not alike").groupBy("id", "text_hash").agg(F.collect_list(F.struct("first", "end")).alias("asked"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), text_hash_of(text_col)).join(differing, ["id", "text_hash"])
    schema = "id long, text_hash long, window long, check long, first int"
    windows = write_scratch(map_texts(texts, extend, schema, "id", "text", "text_hash", "asked"), "windows")
    same = ["window", "check"]
    earliest = windows.groupBy(*same).agg(F.min("id").alias("earliest"), F.max("id").alias("latest"))
    repeated = windows.join(earliest.where("earliest < latest"), same).where("id > earliest")
    return met.where("alike").select("id", "text_hash", "first", "end").union(
        repeated.select("id", "text_hash", "first", (F.col("first") + 1).alias("end"))
    )


def keep_first(text: bytes, matches: list, window: int) -> tuple[int, int, bytes]:
    """(words, words removed, kept words joined by a space) of one text, given
    the windows found in earlier documents."""
    found = words(text)
    n = max(len(found) - window + 1, 0)
    repeated = np.zeros(n, bool)
    if n:
        hashes = WordRuns(word_hashes(found)).windows(window)
        repeated[:] = True
        repeated[np.unique(hashes, return_index=True)[1]] = False  # the first of each in this text
    for m in matches or ():
        repeated[m["first"] : m["end"]] = True
    edges = np.zeros(len(found) + 1, np.int64)
    edges[:n] += repeated
    edges[window : window + n] -= repeated
    kept = np.cumsum(edges)[: len(found)] == 0
    return len(found), len(found) - int(kept.sum()), b" ".join(compress(found, kept.tolist()))


def remove_repeats(
    docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, kept_text: bool = True,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) of every document and, if asked
    for, the ``kept_text``: its words joined by spaces.

    A word goes if a window of ``window`` words covers it whose words also
    start earlier: in a document with a smaller id, or before in the same one.
    Windows are judged on the input. Texts shorter than a window, empty or null
    lose nothing. Rows that share an id take nothing from each other: each is
    judged against other ids and itself. Rows with a null id are judged against
    themselves alone.
    """
    matches = write_scratch(
        matched_windows(docs.where(F.col(id_col).isNotNull()), window, anchor, id_col, text_col)
        .groupBy("id", "text_hash")
        .agg(F.collect_list(F.struct("first", "end")).alias("matches")),
        "matches",
    )

    def cut(ids, texts, found):
        for i, text, m in zip(ids, texts, found):
            n, removed, kept = keep_first(text, m, window)
            row = i, n, removed, hashlib.sha256(kept).hexdigest()
            yield (*row, kept.decode("utf-8", "replace")) if kept_text else row

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), text_hash_of(text_col))
    texts = texts.join(matches, ["id", "text_hash"], "left")
    schema = f"{id_col} long, n_words long, n_removed long, kept_sha256 string"
    return map_texts(texts, cut, schema + ", kept_text string" * kept_text, "id", "text", "matches")
