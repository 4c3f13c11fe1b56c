"""Language of a text by cross-parsing entropy.

A text is cut into phrases, each the longest run that occurs somewhere in a
language's sample. In its own language phrases are long and few. A phrase costs
the bits that point into the sample and those of the letter that ends it, and
a letter that the sample lacks costs its own bits once more, so that a sample
of a few letters explains nothing cheaply. The sum, divided by the text's
length, estimates the cross entropy; the language with the lowest wins.

A suffix automaton per language recognises every run of its sample. Its
transitions are one table, so many texts are parsed side by side, a symbol a
step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsrank.llm.texts import add_columns, map_texts

UNKNOWN = "und"
#: Symbols: 0 fills up, 1 is any run without letters, 2 a letter that no sample has.
FILL, GAP, STRANGE, FIRST = 0, 1, 2, 3
PIECE = 512
PASSAGES = 2
SLICE = 1 << 21


def automaton(symbols: np.ndarray, width: int) -> np.ndarray:
    """Transitions of the suffix automaton of ``symbols``, state by symbol.

    A positive entry is the next state. A negative one ends the phrase: the
    symbol starts the next phrase, in that state. State 1 is the start.
    """
    following: list[dict[int, int]] = [{}, {}]
    length, link = [0, 0], [0, 0]
    last = 1
    for c in symbols.tolist():
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(1)
        p = last
        while p and c not in following[p]:
            following[p][c] = new
            p = link[p]
        if p:
            q = following[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(following)
                following.append(dict(following[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = twin
                while p and following[p].get(c) == q:
                    following[p][c] = twin
                    p = link[p]
        last = new
    table = np.zeros((len(following), width), np.int32)
    for state, edges in enumerate(following):
        table[state, list(edges)] = list(edges.values())
    table = np.where(table == 0, -np.maximum(table[1], 1), table)
    table[:, FILL] = np.arange(len(table))
    return table


@dataclass
class LanguageModel:
    """``symbol`` by code point, and for each language its table and the bits of a phrase."""

    symbol: np.ndarray
    languages: list[str]
    tables: list[np.ndarray]
    bits: list[float]

    def encode(self, text: bytes) -> np.ndarray:
        points = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        found = self.symbol[points]
        gap = found == GAP
        gap[1:] &= gap[:-1]
        gap[:1] = False
        return found[~gap]

    def classify(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """(language, confidence from 0 to 1) of each text."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        out: list[tuple[str, float]] = []
        part: list[np.ndarray] = []
        held = 0
        for text in texts:
            part.append(self.encode(text))
            held += len(part[-1]) + PIECE
            if held >= SLICE:
                out += self._classify(part)
                part, held = [], 0
        return out + self._classify(part) if part else out

    def _classify(self, coded: list[np.ndarray]) -> list[tuple[str, float]]:
        sizes = np.array([len(c) for c in coded])
        pieces = -(-sizes // PIECE)
        starts = np.concatenate([[0], np.cumsum(pieces)])
        flat = np.zeros(starts[-1] * PIECE, np.uint8)
        for c, at in zip(coded, (starts * PIECE).tolist()):
            flat[at : at + len(c)] = c
        steps = np.ascontiguousarray(flat.reshape(-1, PIECE).T).astype(np.int32)
        owner = np.repeat(np.arange(len(coded)), pieces)
        letters = np.array([(c > GAP).any() for c in coded], bool)
        rates = np.empty((len(self.languages), len(coded)))
        for k, (table, bits) in enumerate(zip(self.tables, self.bits)):
            width, entries = table.shape[1], table.ravel()
            state = np.ones(steps.shape[1], np.int32)
            phrases = np.ones(steps.shape[1], np.int32)
            for symbols in steps:
                state = entries.take(state * width + symbols)
                phrases += state < 0
                np.abs(state, out=state)
            lacking = (table[1] == -1).take(steps).sum(0)
            cost = phrases * bits + lacking * np.log2(width)
            rates[k] = np.bincount(owner, cost, len(coded)) / np.maximum(sizes, 1)
        best = rates.argmin(0)
        ranked = np.sort(rates, 0)
        score = 1 - ranked[0] / np.maximum(ranked[1], 1e-9) if len(ranked) > 1 else np.ones(len(coded))
        return [
            (self.languages[b], float(s)) if known else (UNKNOWN, 0.0) for b, s, known in zip(best, score, letters)
        ]


def learn(labelled: DataFrame, letters: int = 50_000, documents: int = 200, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model of every language in ``labelled``.

    Each language is learned from ``letters`` symbols of up to ``documents`` of
    its documents. A hash of their text picks them, and the places in the whole
    text from which ``PASSAGES`` equally long passages are taken. Rows without a
    text or a language are left out. The sample has the same bound for any size
    of corpus.
    """
    size = 2 * letters // documents // PASSAGES
    last = F.greatest(F.char_length(text_col) - size, F.lit(0)) + 1
    place = lambda k: (1 + F.pmod(F.xxhash64(text_col, F.lit(k)), last)).cast("int")
    passages = [F.substring(text_col, place(k), F.lit(size)) for k in range(PASSAGES)]
    whole = F.char_length(text_col) <= size * PASSAGES
    cut = F.when(whole, F.col(text_col)).otherwise(F.concat_ws(" ", *passages))
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    sample = (
        labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
        .select(F.col(lang_col).alias("lang"), cut.alias("text"))
        .withColumn("n", F.row_number().over(pick))
        .where(F.col("n") <= documents)
    )
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "n").collect():
        texts.setdefault(row.lang, []).append(row.text)
    joined = {lang: " ".join(found) for lang, found in texts.items() if any(map(str.isalpha, "".join(found)))}

    seen: dict[str, int] = {}
    for c in "".join(joined.values()).lower():
        if c.isalpha():
            seen[c] = seen.get(c, 0) + 1
    alphabet = {c: FIRST + i for i, c in enumerate(sorted(sorted(seen), key=lambda c: -seen[c])[: 255 - FIRST])}
    symbol = np.full(0x110000, GAP, np.uint8)
    for point in range(0x110000):
        if (c := chr(point)).isalpha():
            symbol[point] = alphabet.get(c.lower(), STRANGE)
    model = LanguageModel(symbol, list(joined), [], [])
    for text in joined.values():
        symbols = model.encode(text.encode("utf-8", "replace"))[:letters]
        model.tables.append(automaton(symbols, FIRST + len(alphabet)))
        model.bits.append(float(np.log2(max(len(symbols), 2) * model.tables[-1].shape[1])))
    return model


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every document, from its whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model knows no language. The score says how far the best
    language is ahead of the second. Only ids and texts are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(ids, texts):
        return [(i, *found) for i, found in zip(ids, shared.value.classify(texts))]

    return map_texts(docs, rows, f"{id_col} long, lang_pred string, score double", id_col, text_col)


def in_known_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without those of undetermined language; a null language becomes
    the predicted one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    found = add_columns(docs, lambda texts: shared.value.classify(texts), "_lang string, _score double", text_col)
    known = found.where(F.col("_lang") != UNKNOWN)
    return known.withColumn(lang_col, F.coalesce(lang_col, "_lang")).drop("_lang", "_score")
