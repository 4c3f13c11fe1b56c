import random
import re

import pytest
from xxhash import xxh64

from llm.corpus import odd_rows, table
from newsrank.llm import simhash
from newsrank.llm.simhash import close_pairs, near_duplicate_groups, one_of_each_group
from newsrank.operators import graph
from newsrank.operators.graph import connected_components
from newsrank.sources.scratch import write_scratch


def fingerprint(text, size=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + size]) for i in range(max(1, len(found) - size + 1))] if found else []
    hashes = [xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, bits):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= bits:
                    label[a], changed = label[b], True
    return label


def check(spark, rows, bits):
    prints = {i: fingerprint(t) for i, t in rows}
    expected = components(prints, bits)
    got = near_duplicate_groups(table(spark, rows), max_bits=bits).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == expected
    return expected


def test_equals_brute_force(spark):
    expected = check(spark, odd_rows(), 2)
    assert 5 < len(set(expected.values())) < len(expected)


def test_smaller_distances(spark):
    for bits in (0, 1):
        check(spark, odd_rows(), bits)


def test_equals_brute_force_on_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    check(spark, [(r.doc_id, r.text) for r in docs.collect()], 2)


def test_empty_table_and_null_ids(spark):
    assert near_duplicate_groups(table(spark, [])).count() == 0
    got = near_duplicate_groups(table(spark, [(None, "a b"), (3, "a b"), (None, "c d e f")])).collect()
    assert sorted((r.doc_id is None, r.component_id or -1) for r in got) == [(False, 3), (True, -1), (True, 3)]


@pytest.mark.parametrize("shared", [0, 3, 64])
@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_links_connect_what_is_close(spark, monkeypatch, bits, shared):
    """Also where every, or no, segment value counts as shared by many."""
    monkeypatch.setattr(simhash, "SHARED", shared)
    pick = random.Random(bits)
    centres = [pick.getrandbits(64) for _ in range(12)]
    prints = sorted({c ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(5))) for c in centres for _ in range(20)})
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    table = spark.createDataFrame(rows, "first long, fingerprint long")
    found = {r.node: r.component for r in connected_components(close_pairs(table, bits)).collect()}
    assert {i: found.get(i, i) for i, _ in rows} == components(dict(enumerate(prints)), bits)


def test_repeated_ids_lose_no_other_text(spark):
    rows = [(1, "a b c d"), (2, "a b c d"), (2, "quite another text here"), (None, "a b c d"), (3, None), (4, "")]
    kept = one_of_each_group(table(spark, rows))
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "a b c d"), (1, "a b c d"), (2, "quite another text here"), (3, "")]
    assert kept.columns == table(spark, rows).columns


def test_exploded_keys_are_not_broadcast(spark, monkeypatch):
    """They are some sixty times the rows that Spark sees in the file."""
    plans = {}

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write_scratch(df, name)

    monkeypatch.setattr(simhash, "write_scratch", noted)
    prints = write_scratch(spark.createDataFrame([(0, 1), (1, 2), (1 << 40, 3)], "fingerprint long, first long"), "prints")
    assert close_pairs(prints).count() > 0
    joins = [line for line in plans["met"].splitlines() if "Join" in line and "Inner" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_no_table_of_documents_is_broadcast(spark, monkeypatch):
    """Neither the fingerprints nor the links between them, however small their files."""
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_scratch(df, name)

    monkeypatch.setattr(graph, "write_scratch", noted)
    groups = near_duplicate_groups(table(spark, odd_rows()))
    plans.append(groups._jdf.queryExecution().executedPlan().toString())
    assert len(plans) > 2 and "SortMergeJoin" in plans[-1]
    assert not [p for p in plans if "Broadcast" in p]
