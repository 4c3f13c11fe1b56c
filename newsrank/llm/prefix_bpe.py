"""SentencePiece BPE encoding from a table of last tokens.

Merging pairs by rank gives every prefix of a text one encoding, and an
encoding's own prefix is the encoding of that part. So it is enough to store
for every prefix the last token. Of the tokens that end there (an automaton
finds them all), it is the one that stands beside the last token of the text
before it: two tokens can be neighbours if encoding their joined text gives
the two back. Ids are then read from the end backwards. The time is linear in
the text, however long it is.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from functools import cache
from operator import add

import numpy as np
from pyspark.sql import DataFrame

from newsrank.llm.texts import map_texts

NORMAL, USER_DEFINED, UNUSED, BYTE = 1, 4, 5, 6
SPACE = "▁"
NEVER = float("-inf")
CACHED = 200_000
CACHED_LENGTH = 48
#: Pairs of pieces whose fit is remembered.
PAIRS = 1 << 19


def remember(known: dict[str, bytes], key: str, ids: bytes) -> bytes:
    """``ids``, also kept in ``known``, which starts anew when it is full."""
    if len(key) <= CACHED_LENGTH:
        if len(known) >= CACHED:
            known.clear()
        known[key] = ids
    return ids


class AfterSpace(dict):
    """Ids of words with the space before them; a word after a line feed
    begins with that instead."""

    def __init__(self, encoder: PieceEncoder):
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        return remember(self, word, self.encoder.part(word if word[0] == "\n" else SPACE + word))


class PieceEncoder(dict):
    """Encodes as the model's own library does; also a bounded memory of
    segments and their ids, as bytes of 32-bit integers."""

    def __init__(self, model_file: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.processor = SentencePieceProcessor(model_file=model_file)
        model = sentencepiece_model_pb2.ModelProto.FromString(self.processor.serialized_model_proto())
        if model.trainer_spec.model_type != model.trainer_spec.BPE:
            raise ValueError(f"{model_file} isn't a BPE model")
        if any(p.type in (USER_DEFINED, UNUSED) for p in model.pieces):
            raise ValueError(f"{model_file} has user-defined or unused pieces, which aren't merged by rank alone")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        bytes_ = {p.piece: i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.bytes = [bytes_[f"<0x{b:02X}>"] for b in range(256)] if bytes_ else None
        self.unknown = self.processor.unk_id()
        if any(c not in self.ids for p in self.ids for c in p):
            raise ValueError(f"{model_file} has a piece with a character that is no piece")
        self.names = [p.piece for p in model.pieces]
        self.ends = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if self.merged(piece) == [piece]:  # else no merges lead to it
                self.ends.add_word(piece, (len(piece) - 1, i))
        self.ends.make_automaton()
        # No piece has these characters side by side, so a text can be cut
        # between them and each part encoded alone.
        self.inside = {a + b for p in self.ids for a, b in zip(p, p[1:])}
        words = not any(b == SPACE != a or "\n" in (a, b) for a, b in self.inside)
        self.segments = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if words else "(?s:.+)").findall
        rules = model.normalizer_spec
        self.plain = words and rules.name == "identity" and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
        self.after_space = AfterSpace(self)
        self.decimal = [str(i) for i in range(len(model.pieces))]
        self.neighbours: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """``text`` after merging its characters by score, the plain way."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            joined = [scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == NEVER:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, left: str, right: str) -> bool:
        return self.merged(left + right) == [left, right]

    def last_tokens(self, text: str) -> list[int]:
        """For every prefix of ``text``, the last id of its encoding."""
        last = [-1] * len(text)
        neighbours, size = self.neighbours, len(self.names)
        for end, (before, token) in self.ends.iter(text):
            if last[end] < 0:
                if end > before:
                    left = last[end - before - 1]
                    pair = left * size + token
                    fits = neighbours.get(pair)
                    if fits is None:
                        if len(neighbours) >= PAIRS:
                            neighbours.clear()
                        fits = neighbours[pair] = self._fit(self.names[left], self.names[token])
                    if not fits:
                        continue
                last[end] = token
        return last

    def __missing__(self, segment: str) -> bytes:
        return remember(self, segment, self.part(segment))

    def part(self, segment: str) -> bytes:
        inside = self.inside
        cuts = [i for i, pair in enumerate(map(add, segment, segment[1:]), 1) if pair not in inside]
        if cuts:
            found = b"".join([self[segment[i:j]] for i, j in zip([0, *cuts], [*cuts, len(segment)])])
        elif len(segment) == 1 and segment not in self.ids:
            found = array("i", [self.bytes[b] for b in segment.encode()] if self.bytes else [self.unknown]).tobytes()
        else:
            last, at, ids = self.last_tokens(segment), len(segment) - 1, []
            while at >= 0:
                ids.append(last[at])
                at -= len(self.names[last[at]])
            found = array("i", ids[::-1]).tobytes()
        return found

    def forget(self) -> None:
        """Frees the memory of words, which the next stage of a job may need."""
        self.clear()
        self.after_space.clear()

    def encode(self, text: str) -> list[int]:
        spaced = text.replace("\n", " \n")
        if self.plain and spaced.strip(" ") == spaced != "" and "  " not in spaced and SPACE not in spaced:
            found = map(self.after_space.__getitem__, spaced.split(" "))
        else:
            found = map(self.__getitem__, self.segments(self.processor.normalize(text)))
        ids = np.frombuffer(b"".join(found), np.int32)
        if not self.bytes:  # unknown characters in a row have one id
            ids = ids[(ids != self.unknown) | (np.diff(ids, prepend=-1) != 0)]
        return ids.tolist()


@cache
def encoder(model_file: str) -> PieceEncoder:
    """One encoder for all tasks of a Python process."""
    return PieceEncoder(model_file)


def encode_documents(
    docs: DataFrame, model_file: str, values: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document and, if
    asked for, the ``ids`` and the ``decoded`` text.

    The whole text is encoded, without begin or end ids, and decoded again by
    the model's library. Null and empty texts have no ids. ``ids_sha256`` is of
    the decimal ids joined by commas. ``model_file`` must be readable on every
    machine. Only ids and texts are read.
    """

    def rows(doc_ids, texts):
        model = encoder(model_file)
        for i, text in zip(doc_ids, texts):
            ids = model.encode(text.decode("utf-8", "replace"))
            decimal = ",".join(map(model.decimal.__getitem__, ids))
            decoded = model.processor.decode(ids) if ids else ""
            row = i, len(ids), _sha256(decimal), _sha256(decoded)
            yield (*row, np.array(ids, np.int32), decoded) if values else row
        model.forget()

    schema = f"{id_col} long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, rows, schema + ", ids array<int>, decoded string" * values, id_col, text_col, lean=True)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()
