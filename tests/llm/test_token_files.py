import os
import random
import zlib

import numpy as np
import pytest

from llm.corpus import odd_rows, table
from newsrank.llm import token_files
from newsrank.llm.token_files import WaveletMatrix, WordEncoder, open_shard, read_shard, read_tokens, write_shard, write_tokens


@pytest.mark.parametrize("size", [0, 1, 7, 8, 511, 512, 513, 5000])
def test_matrix_reads_counts_and_finds(size, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 64)
    values = np.random.default_rng(size).integers(0, 50, size).astype(np.uint32) ** 2
    matrix = WaveletMatrix.of(values, 12)
    assert (matrix.values() == values).all()
    for i in range(0, size, 61):
        assert matrix[i] == values[i]
        assert matrix.count(int(values[i]), i) == (values[:i] == values[i]).sum()
        assert matrix.find(int(values[i]), matrix.count(int(values[i]), i)) == i
    assert matrix.count(3) == 0 and matrix.count(1 << 20) == 0
    with pytest.raises(IndexError):
        matrix.find(3, 0)


@pytest.mark.parametrize("shard_tokens", [100, 1 << 24])
def test_files_hold_every_id_in_order(spark, shard_tokens):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rows = odd_rows() + [(70, "It's DON'T é ...'s a b\x1cc 12,5 <|endoftext|> ΑΣ ΑΣ."), (-3, "first")]
    files = write_tokens(table(spark, rows), path, end_id=1, shard_tokens=shard_tokens)
    got = {r.doc_id: r for r in read_tokens(files).collect()}
    at = 0
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        r = got.pop(i)
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert not got
    first = min(files.collect(), key=lambda f: f.start)
    assert read_shard(first.path)[2][0] == whole.encode("first").ids[0]


def test_empty_table_and_null_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert read_tokens(write_tokens(table(spark, []), path, 1)).count() == 0
    got = read_tokens(write_tokens(table(spark, [(2, "a"), (None, "b c"), (None, None)]), path, 1)).collect()
    assert {r.doc_id: r.start for r in got}[2] == 4 and len(got) == 3


def test_a_lookup_reads_few_blocks(spark, tmp_path, monkeypatch):
    tokens = np.random.default_rng(1).integers(0, 50_000, 3_000_000).astype("<u4")
    path = str(tmp_path / "one.tokens")
    write_shard(path, [7], [len(tokens)], tokens, 16)
    ids, sizes, matrix = open_shard(path)
    read, found = [], matrix.block
    monkeypatch.setattr(matrix, "block", lambda *at: read.append(at) or found(*at))
    assert matrix[2_345_678] == tokens[2_345_678] and len(set(read)) <= 16
    assert matrix.find(int(tokens[5]), 0) == np.flatnonzero(tokens == tokens[5])[0] and len(set(read)) <= 16 * 4
    assert (ids, sizes) == ([7], [3_000_000]) and (read_shard(path)[2].values() == tokens).all()


def test_files_grow_over_batches_of_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        docs = table(spark, [(i, "some words") for i in range(1000)]).coalesce(1)
        files = [r.tokens for r in write_tokens(docs, path, 1, shard_tokens=600).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sum(files) == 3000 and sum(n == 600 for n in files) >= 3 and all(n <= 600 for n in files)


def test_a_full_memory_of_words_gives_the_same_ids(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = " ".join(f"word{i % 50} Other-{i % 70}" for i in range(500)).encode()
    whole = WordEncoder(path).encode(text)
    monkeypatch.setattr(token_files, "CACHED", 20)
    small = WordEncoder(path)
    assert small.encode(text) == whole and len(small.words.new) + len(small.words.old) <= 20


def test_each_different_part_is_encoded_once(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED", 20)
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    made, make = [], encoder.words.make
    encoder.words.make = lambda part: made.append(part) or make(part)
    encoder.encode(" ".join(f"{a}{b}" for a in "abcdefgh" for b in "abcdefgh").encode() * 10)
    assert len(made) == len(set(made)) > 64


def test_parts_of_texts_have_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, draw = Tokenizer.from_file(path), random.Random(1)
    # Texts made up for the test, with characters at which parts could be cut wrongly.
    signs = [*"aabstAZéÉßẞÿŸ÷×þÞ'’<>|.,-_12 \t\n\v\f\r\x1c\0\u0301\u0300\u212a\u212bΣσΑİı中²😀", "<|endoftext|>", "<|ENDOFTEXT|>", "'LL", "don't"]
    texts = ["", *("".join(draw.choices(signs, k=draw.randrange(30))) for _ in range(5000)), ""]
    for text, ids in zip(texts, WordEncoder(path).encode_all(t.encode() for t in texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)
