"""Quality rules applied as a short-circuit cascade.

Every rule's cost and share of rejections is measured on a sample of
documents. The cascade then asks the rules by rejections per second, and a
document leaves at the first rule that rejects it. The order changes the
work, never the verdict: a document is kept if no rule rejects it.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable
from functools import cached_property
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.llm.texts import map_texts, sample_documents, words

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = bytes(range(ord("a"), ord("z") + 1))
ASCII = bytes(range(128))
#: Runs of scripts without spaces between words, with their punctuation: Thai,
#: Lao, Tibetan, Burmese, Khmer, kana, bopomofo and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u2e80-\u312f\u3190-\u9fff\uf900-\ufaff\uff00-\uffef\U00020000-\U0003ffff]+")


def repeated_words(found: list[bytes], size: int) -> int:
    """Words inside windows of ``size`` words that occur at least twice."""
    n = len(found) - size + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in found), np.int64, len(found))
    # Numbers of windows of 1, 2, 4, ... words; equal numbers are equal words.
    width = 1
    while width < size:
        step = min(width, size - width)
        pairs = ids[: len(ids) - step] * (int(ids.max()) + 1) + ids[step:]
        ids = np.unique(pairs, return_inverse=True)[1]
        width += step
    twice = np.bincount(ids)[ids] > 1
    edges = np.zeros(len(found) + 1, np.int64)
    edges[:n] += twice
    edges[size:] -= twice
    return int(np.count_nonzero(np.cumsum(edges)))


class Page:
    """Figures of one text, each worked out when first asked for."""

    def __init__(self, text: bytes):
        self.text = text

    def count(self, characters: bytes) -> int:
        return len(self.text) - len(self.text.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return words(self.text)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text.decode("utf-8", "replace")) - self.count(SPACES)

    @cached_property
    def beyond_ascii(self) -> str:
        return self.text.translate(None, ASCII).decode("utf-8", "replace")

    @cached_property
    def mostly_capitals(self) -> bool:
        """More than half of the letters of any script are upper-case."""
        more = self.beyond_ascii
        upper = self.count(UPPER) + sum(map(str.isupper, more))
        return 2 * upper > self.count(UPPER + LOWER) + sum(map(str.isalpha, more))

    @cached_property
    def odd_word_length(self) -> bool:
        """Words have under 2 or over 14 characters on average.

        Only what is written with spaces between words counts, if it is at
        least half of the text.
        """
        found, chars = self.words, self.word_chars
        if UNSPACED.search(self.beyond_ascii):
            spaced = UNSPACED.sub(" ", self.text.decode("utf-8", "replace"))
            found = words(spaced.encode())
            rest = len(spaced) - sum(map(spaced.count, SPACES.decode()))
            if 2 * rest < chars:
                return False
            chars = rest
        return not 2 * len(found) <= chars <= 14 * len(found)

    @cached_property
    def symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def repeated_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        return repeated_words(self.words, 8)


#: Each says whether a page is rejected.
RULES: dict[str, Callable[[Page], bool]] = {
    "symbols": lambda p: p.symbols > 0.1 * len(p.words),
    "repeated lines": lambda p: p.repeated_lines > 0.5 * len(p.lines),
    "word length": lambda p: p.odd_word_length,
    "capitals": lambda p: p.mostly_capitals,
    "exclamations": lambda p: p.text.count(b"!") > 0.3 * len(p.words),
    "stutter": lambda p: sum(map(eq, p.words, p.words[1:])) > 0.3 * len(p.words),
    "few different words": lambda p: len(set(p.words)) < 0.1 * min(len(p.words), 1000),
}


def rule_order(
    docs: DataFrame, rules: dict[str, Callable[[Page], bool]] = RULES, sample: int = 1000,
    id_col: str = "doc_id", text_col: str = "text",
) -> list[str]:
    """Names of ``rules`` by rejections per second on about ``sample`` documents."""

    def rows(_, texts):
        for name, rejects in rules.items():
            pages = [Page(t) for t in texts]
            start = time.perf_counter()
            rejected = sum(map(rejects, pages))
            yield name, rejected, time.perf_counter() - start

    measured = map_texts(sample_documents(docs, sample, id_col), rows, "rule string, rejected long, seconds double", id_col, text_col)
    total = {r.rule: r for r in measured.groupBy("rule").agg(F.sum("rejected").alias("n"), F.sum("seconds").alias("s")).collect()}
    gain = {name: total[name].n / max(total[name].s, 1e-9) if name in total else 0.0 for name in rules}
    return sorted(rules, key=lambda name: -gain[name])


def judge(
    docs: DataFrame, min_words: int = 20, max_repeated_percent: int = 30,
    rules: dict[str, Callable[[Page], bool]] = RULES, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per document: its figures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` of them in repeated 8-word windows. ``kept``: not
    that, and no rule rejects it. An empty or null text has no words and
    fails. Only ids and texts are read.
    """
    order = rule_order(docs, rules, id_col=id_col, text_col=text_col)

    def rows(ids, texts):
        for i, page in zip(ids, map(Page, texts)):
            n = len(page.words)
            failed = n < min_words or 100 * page.repeated_words > max_repeated_percent * n
            yield (
                i, n, page.word_chars, page.symbols, page.repeated_lines, page.repeated_words, failed,
                not failed and not any(rules[name](page) for name in order),
            )

    schema = (
        f"{id_col} long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
        " n_repeat_words long, base_failed boolean, kept boolean"
    )
    return map_texts(docs, rows, schema, id_col, text_col)
