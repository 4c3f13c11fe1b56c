"""Token ids in compressed files that can be searched: one wavelet matrix per shard.

A shard holds the ids of consecutive documents. Its bit planes, highest bit
first, each sort the ids stably by that bit for the next. With the number of
ones before every block of a plane, a token is read, counted up to any place
or found by occurrence in one step per plane, without decoding the others.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsrank.llm.files import read_bytes, store, write_bytes
from newsrank.llm.texts import Values
from newsrank.session import scratch_folder
from newsrank.sources.scratch import write_scratch

MAGIC = b"WAVELET2"
BLOCK = 1 << 15  # bytes of a plane that are compressed together and have a stored count
SHARD_TOKENS = 1 << 24
FILE = pa.schema([("task", pa.int32()), ("nth", pa.int32()), ("path", pa.string()), ("tokens", pa.int64())])
#: Words and parts of words whose ids a Python process remembers, and their most bytes.
CACHED = 300_000
LONGEST = 48
#: Bytes of texts that are cut up together.
TOGETHER = 1 << 23
#: Lower-case letters of one code point each.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
ONLY_LETTERS = re.compile(f"[{LETTERS}]+").fullmatch
#: What a byte of UTF-8 is part of. An apostrophe can belong to letters, and "<"
#: can begin a special token, so they are no plain signs.
SPACE, LETTER, SIGN, OTHER = range(4)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[list(b" \t\n\v\f\r")] = SPACE
KINDS[33:127] = SIGN
KINDS[list(b"'<")] = OTHER
KINDS[65:91] = KINDS[97:123] = LETTER
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Letters beyond ASCII have two bytes, the first of which is ``LATIN``: by the
#: second, that of the lower-case letter or 0.
LATIN = 0xC3
SECOND = np.zeros(256, np.uint8)
for _letter in LETTERS[26:]:
    for _case in {_letter, _letter.upper()} - {"SS"}:
        SECOND[_case.encode()[1]] = _letter.encode()[1]


class WaveletMatrix:
    """A sequence of non-negative integers as bit planes with rank and select.

    ``ones[level, k]`` counts the ones of a plane before its block ``k``, and
    ``block(level, k)`` gives that block's bytes. A lookup asks for one or two
    blocks of every plane.
    """

    def __init__(self, size: int, ones: np.ndarray, block: Callable[[int, int], np.ndarray]):
        self.size = size
        self.ones = ones
        self.block = block
        self.zeros = [size - int(total) for total in ones[:, -1]]

    @classmethod
    def of(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        planes = []
        values = values.astype(np.uint16 if bits <= 16 else np.uint32)
        counts = np.zeros((bits, -(-len(values) // (8 * BLOCK)) + 1), np.int64)
        for level, count in zip(reversed(range(bits)), counts):
            plane, low, high = [], [values[:0]], []
            for start in range(0, len(values), 8 * BLOCK):
                part = values[start : start + 8 * BLOCK]
                ones = (part >> level & 1).astype(bool)
                plane.append(np.packbits(ones, bitorder="little"))
                low.append(part.compress(~ones))
                high.append(part.compress(ones))
            planes.append(plane)
            np.cumsum([len(part) for part in high], out=count[1:])
            values = np.concatenate(low + high)
        return cls(len(values), counts, lambda level, k: planes[level][k])

    def blocks(self, level: int) -> list[np.ndarray]:
        return [self.block(level, k) for k in range(self.ones.shape[1] - 1)]

    def values(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if len(self.ones) <= 16 else np.uint32
        found = np.zeros(self.size, kind)
        for bit, level in enumerate(reversed(range(len(self.ones)))):
            above = np.empty_like(found)
            low, high = 0, self.zeros[level]
            for start, block in zip(range(0, self.size, 8 * BLOCK), self.blocks(level)):
                part = above[start : start + 8 * BLOCK]
                ones = np.unpackbits(block, count=len(part), bitorder="little").view(bool)
                zeros, ones = np.flatnonzero(~ones), np.flatnonzero(ones)
                part[zeros] = found[low : low + len(zeros)]
                part[ones] = found[high : high + len(ones)] | kind(1 << bit)
                low, high = low + len(zeros), high + len(ones)
            found = above
        return found

    def _ones(self, level: int, end: int) -> int:
        k, rest = divmod(end, 8 * BLOCK)
        if not rest:
            return int(self.ones[level, k])
        block = self.block(level, k)
        last = int(block[rest // 8] & ((1 << rest % 8) - 1)).bit_count() if rest % 8 else 0
        return int(self.ones[level, k]) + int(np.bitwise_count(block[: rest // 8]).sum()) + last

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.size:
            raise IndexError(i)
        value = 0
        for level in range(len(self.ones)):
            k, place = divmod(i, 8 * BLOCK)
            bit = int(self.block(level, k)[place // 8]) >> place % 8 & 1
            ones = self._ones(level, i)
            i = self.zeros[level] + ones if bit else i - ones
            value = 2 * value + bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the copies of ``value`` among the first ``end`` lie below the last plane."""
        start = 0
        if value >> len(self.ones):
            return 0, 0
        for level in range(len(self.ones)):
            low, high = self._ones(level, start), self._ones(level, end)
            if value >> (len(self.ones) - 1 - level) & 1:
                start, end = self.zeros[level] + low, self.zeros[level] + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs among the first ``end`` (all) entries."""
        start, stop = self._range(value, self.size if end is None else end)
        return stop - start

    def find(self, value: int, occurrence: int) -> int:
        """Index of the given occurrence of ``value``, counted from 0."""
        start, stop = self._range(value, self.size)
        if not 0 <= occurrence < stop - start:
            raise IndexError(occurrence)
        at = start + occurrence
        for level in reversed(range(len(self.ones))):
            one = value >> (len(self.ones) - 1 - level) & 1
            at = self._select(level, one, at - self.zeros[level] if one else at)
        return at

    def _select(self, level: int, one: int, k: int) -> int:
        """Index in a plane of the k-th bit that equals ``one``."""
        before = self.ones[level]
        if not one:
            before = np.minimum(np.arange(len(before)) * 8 * BLOCK, self.size) - before
        block = int(np.searchsorted(before, k, "right")) - 1
        bits = np.unpackbits(self.block(level, block), bitorder="little")
        return block * 8 * BLOCK + int(np.flatnonzero(bits == one)[k - int(before[block])])


def write_shard(uri: str, ids: list, sizes: list[int], tokens: np.ndarray, bits: int) -> None:
    """A file with the document ids, their numbers of tokens and the tokens.

    After a short header come the counts of ones before every block and the
    places where the compressed blocks end, then the documents and the blocks.
    """
    import zstandard

    pack = zstandard.ZstdCompressor(level=1).compress
    matrix = WaveletMatrix.of(tokens, bits)
    documents = pack(json.dumps([ids, sizes]).encode())
    blocks = [pack(block.tobytes()) for level in range(bits) for block in matrix.blocks(level)]
    ends = np.cumsum([0, *map(len, blocks)], dtype="<i8")
    head = json.dumps({"tokens": len(tokens), "bits": bits, "blocks": len(blocks) // bits, "documents": len(documents)}).encode()
    write_bytes(uri, MAGIC, len(head).to_bytes(4, "little"), head, matrix.ones.astype("<i8").tobytes(), ends.tobytes(), documents, *blocks)


def _parse(uri: str, read: Callable[[int, int], bytes]) -> tuple[list, list[int], WaveletMatrix]:
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    first = read(0, 12)
    if first[:8] != MAGIC:
        raise ValueError(f"{uri} isn't a token file")
    at = 12 + int.from_bytes(first[8:], "little")
    head = json.loads(read(12, at - 12))
    bits, blocks = head["bits"], head["blocks"]
    counted = bits * (blocks + 1)
    numbers = np.frombuffer(read(at, 8 * (counted + bits * blocks + 1)), "<i8")
    ones, ends = numbers[:counted].reshape(bits, -1), numbers[counted:]
    at += numbers.nbytes
    ids, sizes = json.loads(unpack(read(at, head["documents"])))
    at += head["documents"]

    @lru_cache(4 * bits)
    def block(level: int, k: int) -> np.ndarray:
        start, end = ends[level * blocks + k : level * blocks + k + 2].tolist()
        return np.frombuffer(unpack(read(at + start, end - start)), np.uint8)

    return ids, sizes, WaveletMatrix(head["tokens"], ones, block)


def read_shard(uri: str) -> tuple[list, list[int], WaveletMatrix]:
    """(document ids, numbers of tokens, tokens) of a file, read as a whole."""
    data = memoryview(read_bytes(uri))
    return _parse(uri, lambda at, size: bytes(data[at : at + size]))


def open_shard(uri: str) -> tuple[list, list[int], WaveletMatrix]:
    """The same for lookups: a block is read when a lookup asks for it."""
    files, path = store(uri)
    source = files.open_input_file(path)
    return _parse(uri, lambda at, size: source.read_at(size, at))


class Memory:
    """What was last made of up to ``CACHED`` keys. When half of it is full, that
    half becomes the old one; keys that still occur move back to the new one."""

    def __init__(self, make: Callable[[bytes], bytes]):
        self.make = make
        self.new: dict = {}
        self.old: dict = {}

    def __call__(self, key: bytes) -> bytes:
        if (found := self.new.get(key)) is None:
            if (found := self.old.get(key)) is None:
                found = self.make(key)
            if len(key) <= LONGEST:
                if len(self.new) >= CACHED // 2:
                    self.new, self.old = {}, self.new
                self.new[key] = found
        return found


def cut(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 text, and where its parts begin and the last one ends.

    Parts are white space, runs of LETTERS (made lower-case), runs of plain
    signs and digits, and unchanged whole words that hold anything else. The
    text ends with white space.
    """
    kinds, lower = KINDS[text], LOWER[text]
    first = np.flatnonzero(text == LATIN)
    second = SECOND[text[first + 1]]
    first, second = first[second > 0], second[second > 0]
    kinds[first] = kinds[first + 1] = LETTER
    lower[first + 1] = second
    other = np.flatnonzero(kinds == OTHER)
    if len(other):
        spaces = np.concatenate([[-1], np.flatnonzero(kinds == SPACE)])
        word = np.unique(np.searchsorted(spaces, other))
        edges = np.zeros(len(text), np.int8)
        edges[spaces[word - 1] + 1] = 1
        edges[spaces[word]] = -1
        whole = np.cumsum(edges, dtype=np.int8).view(bool)
        kinds[whole] = OTHER
        np.copyto(lower, text, where=whole)
    return lower, np.concatenate([[0], np.flatnonzero(kinds[1:] != kinds[:-1]) + 1, [len(text)]])


class WordEncoder:
    """Ids of texts by a tokenizer, with a bounded memory of parts of texts.

    Texts are encoded in the parts that ``cut`` makes if the tokenizer treats
    those apart, else as a whole.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenize = self.tokenizer.model.tokenize
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.letters = self._plain_letters()
        self.words = Memory(self._part)

    def _plain_letters(self) -> dict[int, str]:
        """How the model spells each of LETTERS, if it gets runs of them as they
        are, apart from white space, digits and signs and without regard to case."""
        t = self.tokenizer
        if self._ids("a b\tc\n\vd\f\re ") != b"".join(map(self._ids, "abcde")):
            return {}
        if not t.normalizer or not t.pre_tokenizer or any("<" not in a.content for a in t.get_added_tokens_decoder().values()):
            return {}
        spelled = {ord(c): "".join(p for p, _ in t.pre_tokenizer.pre_tokenize_str(c)) for c in LETTERS}
        pieces = [p for p, _ in t.pre_tokenizer.pre_tokenize_str(f"{LETTERS}.,{LETTERS}1-{LETTERS}")]
        alone = pieces.count(LETTERS.translate(spelled)) == 3
        same = all(t.normalizer.normalize_str(text) == text.lower() for text in (LETTERS, LETTERS.upper()))
        return spelled if alone and same else {}

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _part(self, part: bytes) -> bytes:
        text = part.decode("utf-8", "replace")
        if not ONLY_LETTERS(text):
            return self._ids(text)
        return array("I", [token.id for token in self.tokenize(text.translate(self.letters))]).tobytes()

    def encode(self, text: bytes) -> bytes:
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The ids of each text, as unsigned 32-bit integers."""
        if not self.letters:
            yield from (self._ids(text.decode("utf-8", "replace")) for text in texts)
            return
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= TOGETHER:
                yield from self._together(held)
                held, size = [], 0
        if held:
            yield from self._together(held)

    def _together(self, texts: list[bytes]) -> Iterator[bytes]:
        """The same for texts that are cut up at once, so that each different part is looked up once."""
        text, starts = cut(np.frombuffer(b"\n".join([*texts, b""]), np.uint8))
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(text)]
        parts = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers).dictionary_encode()
        ids = [self.words(part) for part in parts.dictionary.to_pylist()]
        which = parts.indices.to_numpy()
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        # Ids of all parts in a row: each part's begin where those of different parts before it end.
        before = np.concatenate([[0], np.cumsum(sizes[which])])
        shift = (np.cumsum(sizes) - sizes)[which] - before[:-1]
        row = np.frombuffer(b"".join(ids), "<u4")[np.arange(before[-1]) + np.repeat(shift, sizes[which])]
        ends = before[np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))]
        return (row[start:end].tobytes() for start, end in pairwise([0, *ends.tolist()]))


@cache
def encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a Python process."""
    return WordEncoder(tokenizer_file)


def write_tokens(
    docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None, shard_tokens: int = SHARD_TOKENS,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Encode every whole text and write the ids in ascending order of documents.

    Each document ends with ``end_id``; null and empty texts have nothing else.
    Returns (path, start, tokens) of every file, ``start`` being the number of
    tokens in all files before. A task writes files of about ``shard_tokens``
    under names of its own, and only files of finished tasks are returned, so
    a lost executor leaves nothing half-written in the result. Null ids come
    first; rows that share an id keep no set order among them.
    """
    folder = folder or scratch_folder(docs.sparkSession, "tokens")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        model, end = encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        bits = max(model.bits, end_id.bit_length())
        task = TaskContext.get().partitionId()
        names, held, total, nth = [], [], 0, 0

        def file() -> pa.RecordBatch:
            path = f"{folder}/{uuid.uuid4().hex}.tokens"
            write_shard(path, names, [len(h) // 4 for h in held], np.frombuffer(b"".join(held), "<u4"), bits)
            return pa.RecordBatch.from_pylist([{"task": task, "nth": nth, "path": path, "tokens": total}], FILE)

        for part in batches:
            for name, ids in zip(part.column(0).to_pylist(), model.encode_all(Values(part.column(1)))):
                names.append(name)
                held.append(ids + end)
                total += len(held[-1]) // 4
                if total >= shard_tokens:
                    yield file()
                    names, held, total, nth = [], [], 0, nth + 1
        if names:
            yield file()

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    ordered = docs.select(F.col(id_col).alias("id"), text.alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    written = write_scratch(ordered.mapInArrow(shards, "task int, nth int, path string, tokens long"), "token-files")
    # One row per task, then the files of each task: no long list in one place.
    sums = written.groupBy("task").agg(F.sum("tokens").alias("total"))
    earlier = sums.select(
        "task", F.coalesce(F.sum("total").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("task").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    return (
        written.withColumn("inside", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
        .join(earlier, "task")
        .select("path", (F.col("before") + F.col("inside")).alias("start"), "tokens")
    )


def read_tokens(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, path) of every document in the files
    that ``write_tokens`` returned; the checksum is of the ids as little-endian
    unsigned 32-bit integers."""

    def rows(parts):
        for part in parts:
            for file in part.to_pylist():
                ids, sizes, matrix = read_shard(file["path"])
                tokens = matrix.values().astype("<u4")
                ends = np.cumsum(sizes)
                starts = ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, pa.int64()), pa.array(file["start"] + starts), pa.array(sizes, pa.int64()),
                        pa.array([zlib.crc32(tokens[a:b].tobytes()) for a, b in zip(starts, ends)], pa.int64()),
                        pa.array([file["path"]] * len(ids)),
                    ],
                    [id_col, "start", "n_tokens", "ids_crc32", "path"],
                )

    listed = write_scratch(files, "files")
    spread = listed.repartition(max(1, min(listed.count(), 10_000)))
    return spread.mapInArrow(rows, f"{id_col} long, start long, n_tokens long, ids_crc32 long, path string")
