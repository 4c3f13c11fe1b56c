"""Exact search for the vectors with the largest inner products.

Fagin's threshold algorithm: every dimension has a list of the vectors sorted
by that component. A query reads all lists from their better end at once and
scores each vector when it first meets it. What it has not met cannot score
more than the components at the places it has reached, so it stops as soon as
that bound is below its k-th best score.

Spark deals out the candidates; queries go to them in blocks of a fixed size.
Each task carries its best scores from one part of its candidates to the next,
which makes the bound bite earlier, and sends on at most k rows a query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrank.sources.scratch import write_scratch

#: Components of the queries sent to the tasks at a time: 16 MB.
QUERY_BLOCK = 1 << 21
#: Components of the candidates whose lists a task holds at a time: 32 MB.
CANDIDATE_BLOCK = 1 << 20
#: Places of each list that a query reads first; then twice as many, and so on.
FIRST_READ = 32


class SortedLists:
    """Candidates with one list per dimension and direction."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        rising = np.argsort(vectors, axis=0, kind="stable").T
        # List d falls along dimension d, list d + dimensions rises.
        self.rows = np.concatenate([rising[:, ::-1], rising]).astype(np.int32)
        values = np.take_along_axis(vectors.T, rising, axis=1)
        self.values = np.concatenate([values[:, ::-1], values])

    def search(self, query_id: int, query: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int):
        """``best`` (scores and ids, best first) after meeting these candidates."""
        used = np.flatnonzero(query)
        lists = np.where(query[used] > 0, used, used + len(query))
        met = np.zeros(len(self.ids), bool)
        at, step = 0, FIRST_READ
        while at < len(self.ids):
            scores, ids = best
            if len(scores) == k and self.values[lists, at] @ query[used] < scores[-1]:
                return best
            new = np.zeros(len(self.ids), bool)
            if len(used):
                new[self.rows[lists, at : at + step]] = True
                new &= ~met
            else:
                new[:] = True  # every score is 0: the ids decide
            rows = np.flatnonzero(new)
            met |= new
            found = self.vectors[rows] @ query
            keep = self.ids[rows] != query_id
            if len(scores) == k:
                keep &= found >= scores[-1]
            if keep.any():
                scores, ids = np.concatenate([scores, found[keep]]), np.concatenate([ids, self.ids[rows[keep]]])
                order = np.lexsort((ids, -scores))[:k]
                best = scores[order], ids[order]
            if met.all():
                return best
            at, step = at + step, 2 * step
        return best


def scaled(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component, as doubles that hold it exactly.

    Components are held within the range in which a score fits 53 bits.
    """
    most = F.floor(F.sqrt(F.lit(float(1 << 53)) / F.size(vector)))
    whole = lambda x: F.floor(x.cast("double") * scale).cast("double")
    return F.transform(vector, lambda x: F.greatest(-most, F.least(most, whole(x))).cast("double"))


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)


def blocks(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, vectors) of rows of equal length, some ``CANDIDATE_BLOCK`` components at a time."""
    waiting: dict[int, list] = {}
    for part in parts:
        ids, vectors = part.column(0).to_numpy(), part.column(1)
        lengths = np.diff(vectors.offsets.to_numpy())
        for size in np.unique(lengths):
            rows = np.flatnonzero(lengths == size)
            found = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)
            held = waiting.setdefault(int(size), [])
            held.append((ids[rows], found))
            if sum(v.size for _, v in held) >= CANDIDATE_BLOCK:
                yield _joined(waiting.pop(int(size)))
    yield from map(_joined, waiting.values())


def _joined(held: list) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([ids for ids, _ in held]), np.concatenate([vectors for _, vectors in held])


def top_k(
    vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): for every row that ``queries`` selects,
    the ``k`` other rows with the largest inner products, ties to the smaller id.

    Components count as floor(``scale`` * x), so scores are whole numbers and
    exact. All rows but those with the query's own id are candidates; fewer than
    ``k`` give fewer rows. Null and empty vectors, vectors with a null or
    non-finite component and rows without an id take no part. Vectors meet those
    of equal length alone. Of query rows with one id the smallest vector asks,
    once; repeated candidates are found as often as they occur.
    """
    spark = vectors.sparkSession
    wanted = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
    whole = scaled(F.col(vector_col), scale).alias("vector")
    asked = wanted.where(queries).select(F.col(id_col).cast("long").alias("id"), whole).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = write_scratch(asked, "queries")
    rows = wanted.select(F.col(id_col).cast("long").alias("id"), whole)
    parts = 1 + (asked.agg(F.sum(F.size("vector"))).head()[0] or 0) // QUERY_BLOCK
    found = None
    for part in range(parts):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
        sent = spark.sparkContext.broadcast([(i.as_py(), np.array(v.values)) for i, v in zip(block["id"], block["vector"])])

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            best = {i: (np.empty(0), np.empty(0, np.int64)) for i, _ in sent.value}
            for ids, candidates in blocks(batches):
                lists = SortedLists(ids, candidates)
                for query_id, query in sent.value:
                    if len(query) == candidates.shape[1]:
                        best[query_id] = lists.search(query_id, query, best[query_id], k)
            for query_id, (scores, ids) in best.items():
                yield pa.RecordBatch.from_pydict(
                    {"query_id": np.full(len(ids), query_id), "vec_id": ids, "score": scores.astype(np.int64)}
                )

        met = write_scratch(rows.mapInArrow(search, "query_id long, vec_id long, score long"), "scores")
        found = met if found is None else found.union(met)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
