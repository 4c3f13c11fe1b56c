import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsrank.llm import top_vectors


def by_brute_force(rows, every, k, scale=256):
    usable = {}
    for i, vector in rows:
        if i is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault(i, []).append([math.floor(scale * x) for x in vector])
    out = []
    for i in usable:
        if i % every == 0:
            query = min(usable[i])
            scores = [(-sum(a * b for a, b in zip(query, v)), j) for j in usable if j != i for v in usable[j] if len(v) == len(query)]
            out += [(i, rank, j, -score) for rank, (score, j) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def found(spark, rows, every, k):
    schema = "vec_id long, embedding array<float>, vector string, id int, rank string"
    table = spark.createDataFrame([(i, v, "x", 0, "x") for i, v in rows], schema).repartition(3)
    return sorted(map(tuple, top_vectors.top_k(table, F.col("vec_id") % every == 0, k).collect()))


def vectors(n, dimensions, seed, spread=1.0):
    made = np.random.default_rng(seed).normal(size=(n, dimensions)) * spread ** np.arange(dimensions)
    return [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(made)]


@pytest.mark.parametrize("block", [1 << 20, 500])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(top_vectors, "QUERY_BLOCK", block)
    rows = vectors(700, 12, 1) + vectors(30, 12, 2)[:9]
    assert found(spark, rows, 20, 5) == by_brute_force(rows, 20, 5)


def test_odd_rows_and_ties(spark):
    same = [(i, [0.5, -0.25]) for i in range(100, 160)]
    rows = same + [
        (0, [1.0, 0.0]), (10, [0.0, 0.0]), (20, None), (30, []), (40, [1.0, None]), (50, [float("nan"), 1.0]), (60, [float("inf"), 1.0]),
        (None, [9.0, 9.0]), (70, [1.0, 2.0, 3.0]), (71, [1.0, 2.0, 2.0]), (-10, [-0.001, 3.0]), (80, [4.0]),
    ]
    assert found(spark, rows, 10, 5) == by_brute_force(rows, 10, 5)
    assert found(spark, [], 10, 5) == []


def test_stops_before_it_has_met_every_vector():
    rows = vectors(4000, 8, 3, spread=0.4)
    values = np.floor(256 * np.array([v for _, v in rows]))
    lists = top_vectors.SortedLists(np.arange(4000), values)

    class Counted(np.ndarray):
        met = 0

        def __getitem__(self, key):
            picked = np.asarray(self)[key]
            Counted.met += len(picked)
            return picked

    lists.vectors = values.view(Counted)
    scores, ids = lists.search(0, values[0], (np.empty(0), np.empty(0, np.int64)), 5)
    exact = values @ values[0]
    exact[0] = -np.inf
    assert scores.tolist() == sorted(exact, reverse=True)[:5] and Counted.met < 2000
