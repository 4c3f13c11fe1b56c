"""Fill-in-the-middle training texts, arranged as piece tables.

A piece is (buffer, start, end): a stretch of one of two buffers that never
change, the document's text and the three marks. Cutting a document splits its
piece, an arrangement is a permutation of pieces between marks, and the inverse
permutation restores the document. Digests read piece by piece, so a text is
only copied where the arranged text itself is wanted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from newsrank.llm.texts import map_texts

TEXT, MARKS = 0, 1
MARK_BYTES = b"<P><S><M>"
#: The mark before each part of a document: prefix, middle and suffix.
PREFIX, MIDDLE, SUFFIX = 0, 1, 2
MARK_OF = {PREFIX: (MARKS, 0, 3), SUFFIX: (MARKS, 3, 6), MIDDLE: (MARKS, 6, 9)}
#: Order of the parts in each form.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

Piece = tuple[int, int, int]


def unit_starts(text: bytes) -> np.ndarray:
    """Where each unit of ``text`` begins: a run of the letters A-Z and a-z, or
    any other single character."""
    codes = np.frombuffer(text, np.uint8)
    letter = ((codes | 32) - np.uint8(97)) < 26
    begins = (codes & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins)


def split(piece: Piece, *places: int) -> list[Piece]:
    """The pieces between ascending ``places`` in the piece's buffer."""
    buffer, start, end = piece
    return [(buffer, a, b) for a, b in pairwise((start, *places, end))]


def arrange(parts: Sequence[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each after its mark."""
    return [piece for part in FORMS[form] for piece in (MARK_OF[part], parts[part])]


def parts_of(arranged: Sequence[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix again: the inverse of ``arrange``."""
    return [arranged[2 * FORMS[form].index(part) + 1] for part in (PREFIX, MIDDLE, SUFFIX)]


def pieces_of(output: bytes, form: str) -> list[Piece]:
    """The pieces of an arranged text, found by its marks."""
    if form == "plain":
        return [(TEXT, 0, len(output))]
    places = [output.index(MARK_BYTES[a:b]) for _, a, b in (MARK_OF[part] for part in FORMS[form])]
    return split((TEXT, 0, len(output)), *(edge for place in places for edge in (place, place + 3)))[1:]


def stream(text: bytes, pieces: Sequence[Piece]) -> Iterator[memoryview]:
    """The bytes of ``pieces``, without a copy."""
    buffers = {TEXT: memoryview(text), MARKS: memoryview(MARK_BYTES)}
    return (buffers[buffer][start:end] for buffer, start, end in pieces)


def digest(text: bytes, pieces: Sequence[Piece]) -> str:
    """SHA-256 of ``pieces``, in hex."""
    made = hashlib.sha256()
    for stretch in stream(text, pieces):
        made.update(stretch)
    return made.hexdigest()


def restore(output: bytes, form: str) -> list[Piece]:
    """The pieces of ``output`` that make up the original document."""
    found = pieces_of(output, form)
    return found if form == "plain" else parts_of(found, form)


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the id and the seed alone."""
    made = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(made[i : i + 4]) for i in range(0, 16, 4)]


def cut_and_arrange(text: bytes, doc_id: int | None, seed: int, percent: int, spm_percent: int):
    """(units, form, parts, pieces) of one document; a plain one has no parts."""
    starts = unit_starts(text)
    first, second, chosen, order = draws(doc_id, seed)
    whole = (TEXT, 0, len(text))
    if not text or chosen % 100 >= percent or any(mark in text for mark in (b"<P>", b"<S>", b"<M>")):
        return len(starts), "plain", None, [whole]
    places = sorted((first % (len(starts) + 1), second % (len(starts) + 1)))
    parts = split(whole, *(int(starts[p]) if p < len(starts) else len(text) for p in places))
    form = "spm" if order % 100 < spm_percent else "psm"
    return len(starts), form, parts, arrange(parts, form)


def characters(text: bytes, piece: Piece) -> int:
    codes = np.frombuffer(text, np.uint8)[piece[1] : piece[2]]
    return int(np.count_nonzero((codes & 0xC0) != 0x80))


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
    texts: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document cut at two random places between units and rearranged, so
    that a model learns to fill in the middle.

    ``percent`` of the documents are rearranged, ``spm_percent`` of those with
    the suffix first; both choices and the cuts follow from ``seed`` and the id,
    so a task that runs again gives the same rows. Returns one row per
    document: the id, ``n`` units, ``form`` (plain, psm or spm), the characters
    in prefix and middle (null if plain), ``output_sha256``,
    ``restored_sha256`` (of the document rebuilt from the arranged text) and,
    with ``texts``, the arranged text as ``output``.

    Null texts count as empty. Empty texts and texts that contain a mark stay
    plain. Rows with one id are cut by the same draws, each at places in its
    own text; a null id has draws of its own. Other columns are not read.
    """

    def rows(ids, found):
        for doc_id, text in zip(ids, found):
            n, form, parts, pieces = cut_and_arrange(text, doc_id, seed, percent, spm_percent)
            output = b"".join(stream(text, pieces))
            sizes = (characters(text, parts[PREFIX]), characters(text, parts[MIDDLE])) if parts else (None, None)
            made = (doc_id, n, form, *sizes, digest(text, pieces), digest(output, restore(output, form)))
            yield (*made, output.decode()) if texts else made

    schema = (
        f"{id_col} long, n long, form string, prefix_chars long, middle_chars long, "
        "output_sha256 string, restored_sha256 string" + (", output string" if texts else "")
    )
    return map_texts(docs, rows, schema, id_col, text_col)


def restore_documents(arranged: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, text) of the documents behind the rows of ``fill_in_middle``; a null
    form counts as plain."""

    def rows(ids, outputs, forms):
        for doc_id, output, form in zip(ids, outputs, forms):
            yield doc_id, b"".join(stream(output, restore(output, form or "plain"))).decode()

    return map_texts(arranged, rows, f"{id_col} long, text string", id_col, "output", "form")
