import hashlib

import pytest
from pyspark.sql import functions as F

from newsrank.llm.merkle import fold, leaf, manifest, siblings


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes, fanout):
    """(top, siblings of each node on its way there), level by level."""
    below, beside = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [slice(i, i + fanout) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for k, leaves in enumerate(below[run]):
                for i in leaves:
                    beside[i].append("".join(nodes[run][:k] + nodes[run][k + 1 :]))
        below = [sum(below[run], []) for run in runs]
        nodes = [sha(*nodes[run]) for run in runs]
    return nodes[0], ["".join(b) for b in beside]


def by_hand(rows, fanout):
    """{(group, id): (digest, top, root, proof)} of rows with unique ids."""
    groups = {}
    for group, i, digest in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        groups.setdefault(group, []).append((i, digest))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    climbed = [climb([d for _, d in groups[g]], fanout) for g in names]
    root, above = climb([top for top, _ in climbed], fanout)
    return {
        (g, i): (d, top, root, sha(own + up))
        for g, (top, beside), up in zip(names, climbed, above)
        for (i, d), own in zip(groups[g], beside)
    }


def result(proven):
    rows = proven.withColumn("proof", F.sha2(siblings(F.col("path")), 256)).collect()
    return {(r.group, r.id): (r.digest, r.top, r.root, r.proof) for r in rows}


SCHEMA = "group string, id long, digest string, at string, size string, top string"


def leaves(spark, rows):
    """With extra columns whose names clash with those of the levels."""
    return spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA).drop("at", "size", "top").repartition(3)


@pytest.mark.parametrize("fanout", [2, 16])
def test_equals_a_tree_built_by_hand(spark, fanout):
    ids = [None, -(1 << 62), -65, -64, -1, 0, 1, 63, 64, 127, 1 << 40, (1 << 63) - 1]
    rows = [("odd", i, sha("odd", str(i))) for i in ids]
    rows += [("big", 7 * i, sha("big", str(i))) for i in range(600)] + [("é", 5, sha("e")), (None, 5, sha("n")), ("", 5, sha("")), ("z", 1, "1"), ("z", 2, "2")]
    rows += [(f"g{k}", k, sha(str(k))) for k in range(20)]
    proven = manifest(leaves(spark, rows), fanout)
    assert result(proven) == by_hand(rows, fanout)
    assert proven.where(fold(F.col("path"), F.col("digest")) != F.col("root")).isEmpty()


def test_one_row_and_none(spark):
    assert result(manifest(leaves(spark, [("a", 3, "d")]))) == {("a", 3): ("d", "d", "d", sha())}
    assert manifest(leaves(spark, [])).count() == 0


def test_rows_that_share_an_id(spark):
    rows = [("a", i, sha(str(i))) for i in range(40)]
    other = max(sha(str(k)) for k in range(100, 200))
    got = manifest(leaves(spark, rows + rows[:5] + [("a", 7, other)]))
    intact = fold(F.col("path"), F.col("digest")) == F.col("root")
    assert got.where(intact).count() == 45 and [r.digest for r in got.where(~intact).collect()] == [other]
    assert {r.root for r in got.collect()} == {by_hand(rows, 16)["a", 0][2]}


def test_leaf_tells_values_and_nulls_apart(spark):
    rows = spark.createDataFrame([(1, "é:"), (None, "-"), (12, None), (1, "")], "n int, t string")
    made = [r[0] for r in rows.select(leaf([F.col("n"), F.col("t")])).collect()]
    assert made == [sha("1:13:é:"), sha("-1:-"), sha("2:12-"), sha("1:10:")]
