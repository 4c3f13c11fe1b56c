import hashlib
import re

import pytest

from llm.corpus import odd_rows, table
from newsrank.llm.repeats import remove_repeats


def by_brute_force(rows, window=20):
    seen, out = set(), {}
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(found) - window + 1):
            w = tuple(found[at : at + window])
            if w in seen:
                gone.update(range(at, at + window))
            seen.add(w)
        kept = " ".join(w for k, w in enumerate(found) if k not in gone)
        out[i] = (len(found), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def result(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in df.collect()}


def test_equals_brute_force_on_odd_rows(spark):
    rows = odd_rows()
    assert result(remove_repeats(table(spark, rows))) == by_brute_force(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_brute_force_on_documents(spark, data_dir, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    assert result(remove_repeats(docs)) == by_brute_force([(r.doc_id, r.text) for r in docs.collect()])


def test_empty_table(spark):
    assert remove_repeats(table(spark, [])).count() == 0


def test_null_ids_are_compared_with_themselves_alone(spark):
    twice = " ".join(f"w{i}" for i in range(25))
    got = remove_repeats(table(spark, [(None, f"{twice} {twice}"), (1, twice)])).orderBy("doc_id").collect()
    assert [r.n_removed for r in got] == [25, 0]


def test_different_texts_with_one_id(spark):
    a, b = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    rows = [(1, a), (2, b), (2, a), (2, f"x {b}"), (3, f"{b} y"), (3, f"y {a[:80]}"), (3, "short")]
    got = remove_repeats(table(spark, rows)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in got) == [(1, 30, 0), (2, 30, 0), (2, 30, 30), (2, 31, 0), (3, 1, 0), (3, 24, 22), (3, 31, 30)]
