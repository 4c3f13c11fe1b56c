import re
from itertools import combinations
from math import ceil

import pytest

from llm.corpus import odd_rows, prose, table
from newsrank.llm.decontaminate import clean_documents, contaminated


def split(text):
    return re.findall(r"\w+", (text or "").lower())


def overlaps(docs, items, stretch=13):
    """Every alignment of every item over every document."""
    out = {}
    for d, text in docs:
        found = split(text)
        for i, item in items:
            words = split(item)
            need = min(stretch, len(words))
            if not words:
                continue
            for first in range(1 - len(words), len(found)):
                equal = [0 <= first + k < len(found) and found[first + k] == w for k, w in enumerate(words)]
                if sum(equal) >= 0.8 * need and any(sum(equal[k : k + need]) >= 0.8 * need for k in range(len(words))):
                    out[d, i] = max(out.get((d, i), 0), sum(equal))
    return out


def items():
    return [(i, prose(100 + i, n)) for i, n in enumerate((8, 12, 20, 40, 60, 5))] + [(90, None), (91, ""), (92, prose(102, 20))]


def test_finds_whole_partial_and_edited_passages(spark):
    bench = items()
    replaced = " ".join("other" if k % 5 == 4 else w for k, w in enumerate(bench[3][1].split()))
    half = " ".join(bench[4][1].split()[30:])
    docs = [
        (1000, f"{prose(8, 50)} {bench[0][1]}. {prose(9, 20)}"), (1001, bench[1][1].upper()), (1002, bench[2][1]),
        (1003, f"{prose(10, 9)} {replaced} x"), (1004, f"{half} {prose(11, 99)}"), (1005, bench[5][1]), (1006, prose(12, 500)),
    ]
    got = contaminated(table(spark, docs), spark.createDataFrame(bench, "item_id long, text string"))
    found = {(r.doc_id, r.item_id): r.n_matched for r in got.collect()}
    assert found == overlaps(docs, bench)
    assert {d for d, _ in found} >= {1000, 1001, 1002, 1003, 1004, 1005}
    shuffled = contaminated(table(spark, docs), spark.createDataFrame(bench, "item_id long, text string"), broadcast_rows=0)
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, got.collect()))


@pytest.mark.parametrize("size", range(1, 16))
def test_finds_every_allowed_replacement(spark, size):
    words = [f"item{k}" for k in range(size)]
    replaced = size - ceil(0.8 * min(size, 13)) if size <= 13 else 2
    ways = [set(c) for n in range(replaced + 2) for c in combinations(range(size), n)]
    docs = [(i, " ".join(["before"] * (i % 3) + ["other" if k in way else w for k, w in enumerate(words)])) for i, way in enumerate(ways)]
    docs += [(5000 + n, " ".join(words[n:] + ["after"])) for n in range(3)] + [(6000 + n, " ".join(words[: size - n])) for n in range(3)]
    bench = [(1, " ".join(words))]
    got = contaminated(table(spark, docs), spark.createDataFrame(bench, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.n_matched for r in got.collect()} == overlaps(docs, bench)


def test_different_texts_with_one_id(spark):
    passage = prose(5, 20)
    docs = table(spark, [(1, "nothing of it"), (1, passage), (None, passage), (2, passage), (2, passage), (3, None)])
    bench = spark.createDataFrame([(7, passage), (8, "nothing")], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.item_id) for r in contaminated(docs, bench).collect()) == [(0, 7), (1, 7), (1, 8), (2, 7)]
    assert sorted((r.doc_id or 0, r.text) for r in clean_documents(docs, bench).collect() if r.text) == [(0, passage), (1, "nothing of it")]


def test_equals_brute_force_on_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("length(text) < 3000")
    bench = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    found = {(r.doc_id, r.item_id): r.n_matched for r in contaminated(docs, bench).collect()}
    assert found == overlaps([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in bench.collect()])
    assert found


def test_clean_documents_stay(spark):
    rows = odd_rows()
    bench = spark.createDataFrame([(1, dict(rows)[10])], "item_id long, text string")
    kept = clean_documents(table(spark, rows), bench)
    assert {r.doc_id for r in kept.collect()} == set(dict(rows)) - {8, 9, 10, 11, 12, 13}
    assert sorted(kept.columns) == sorted(table(spark, rows).columns)
    assert clean_documents(table(spark, []), bench).count() == 0
    assert clean_documents(table(spark, rows), bench.where("false")).count() == len(rows)
