"""Each client's articles of highest affinity, without scoring every article.

The affinity is the inner product of two vectors without negative components.
Articles with similar vectors share a block, and the highest value of each
component in a block bounds the affinity of all its articles. A client scores
the blocks of highest bound first and then only those whose bound exceeds the
lowest affinity it would keep, so no better article is missed.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsrank.operators.ranking import row_number_within
from newsrank.sources.scratch import write_scratch

#: Clients whose bounds are computed together.
CLIENTS = 4096
#: Blocks that a client scores before it has a lowest affinity to keep.
FIRST = 2
#: Sums of single-precision products may differ in their last digits.
ROUNDING = np.float32(1 + 1e-5)

VISITS = "block long, clients array<long>, vectors array<float>, least array<float>, take array<long>"


def article_blocks(articles: DataFrame, size: int) -> DataFrame:
    """(block, articles, vectors): ``size`` articles each, with the same leading component and like values of it."""
    lead = F.array_max("features")
    order = [F.array_position("features", lead).asc(), lead.desc(), F.col("article_id").asc()]
    numbered = row_number_within(articles, [], order, "_n").withColumn("block", F.floor((F.col("_n") - 1) / size))
    packed = numbered.groupBy("block").agg(F.collect_list(F.struct("article_id", "features")).alias("all"))
    return packed.select("block", F.col("all.article_id").alias("articles"), F.flatten("all.features").alias("vectors"))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _visits(clients: DataFrame, highest: np.ndarray, seen: int, until: int, top: int) -> DataFrame:
    """The blocks that ``clients`` score next, with all clients of a batch that
    do so. Linked articles don't count, so as many more are taken."""

    def rows(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, CLIENTS):
                batch = whole.slice(start, CLIENTS)
                ids, least = (batch[c].to_numpy(zero_copy_only=False) for c in ("client_id", "least"))
                vectors = _matrix(batch["features"], highest.shape[1])
                # Summed one by one: a matrix product may round a client otherwise in another
                # batch, and its blocks must keep their order from one turn to the next.
                bounds = sum(np.multiply.outer(vectors[:, k], highest[:, k]) for k in range(highest.shape[1])) * ROUNDING
                place = np.empty(bounds.shape, np.int32)
                np.put_along_axis(place, np.argsort(-bounds, axis=1, kind="stable"), np.arange(len(highest), dtype=np.int32)[None], 1)
                look = (place >= seen) & np.where(least[:, None] < 0, place < until, bounds > least[:, None])
                take = np.full(bounds.shape, top, np.int64)
                linked = batch["linked"].flatten()
                owner = np.repeat(np.arange(len(ids)), batch["linked"].value_lengths().to_numpy(zero_copy_only=False))
                take[owner, linked.field("block").to_numpy()] += linked.field("n").to_numpy()
                blocks = np.flatnonzero(look.any(0))
                who = [np.flatnonzero(look[:, b]) for b in blocks]
                columns = [
                    pa.array(blocks, pa.int64()),
                    pa.array([ids[w] for w in who], pa.list_(pa.int64())),
                    pa.array([vectors[w].ravel() for w in who], pa.list_(pa.float32())),
                    pa.array([least[w] for w in who], pa.list_(pa.float32())),
                    pa.array([take[w, b] for w, b in zip(who, blocks)], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["block", "clients", "vectors", "least", "take"])

    return clients.mapInArrow(rows, VISITS)


def _scored(visits: DataFrame, blocks: DataFrame, width: int) -> DataFrame:
    """(client_id, article_id, affinity) of the best articles of each visited block."""

    def rows(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                ids, vectors, least, take, articles, others = (
                    batch[c][i].values for c in ("clients", "vectors", "least", "take", "articles", "article_vectors")
                )
                vectors, others = (v.to_numpy(zero_copy_only=False).reshape(-1, width) for v in (vectors, others))
                picks, values = [], []
                for scores, low, most in zip(vectors @ others.T, least.to_numpy(), take.to_numpy()):
                    pick = np.flatnonzero(scores > low)
                    if len(pick) > most:
                        pick = pick[np.argsort(-scores[pick], kind="stable")[:most]]
                    picks.append(pick)
                    values.append(scores[pick])
                columns = [
                    pa.array(np.repeat(ids.to_numpy(), [len(p) for p in picks])),
                    articles.take(pa.array(np.concatenate(picks))),
                    pa.array(np.concatenate(values)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["client_id", "article_id", "affinity"])

    # A visit is many times larger than Spark expects, too large for a broadcast.
    met = visits.join(blocks.withColumnRenamed("vectors", "article_vectors").hint("merge"), "block")
    return met.mapInArrow(rows, "client_id long, article_id string, affinity float")


def best_unlinked(clients: DataFrame, articles: DataFrame, links: DataFrame, top: int) -> DataFrame:
    """(client_id, article_id, affinity, rank) of each client's ``top`` articles without a link.

    ``clients`` and ``articles`` have one row per id, with ``features`` of the
    same length and no negative value. Of equal affinities at the end of a
    client's list, any may be taken.
    """
    # About as many blocks as articles in a block: neither outgrows a task.
    blocks = write_scratch(article_blocks(articles, max(64, isqrt(articles.count()))), "blocks")
    width = len(articles.select("features").head()[0]) if not blocks.isEmpty() else 0
    component = lambda k: F.array_max(F.transform(F.sequence(F.lit(k), F.size("vectors") - 1, F.lit(width)), lambda i: F.get("vectors", i)))
    highest = blocks.select("block", *[component(k) for k in range(width)]).orderBy("block").collect()
    highest = np.array([row[1:] for row in highest], np.float32).reshape(-1, width)

    places = blocks.select("block", F.explode("articles").alias("article_id"))
    counts = links.join(places, "article_id").groupBy("client_id", "block").agg(F.count(F.lit(1)).alias("n"))
    linked = counts.groupBy("client_id").agg(F.collect_list(F.struct("block", "n")).alias("linked"))
    none = F.array().cast("array<struct<block: bigint, n: bigint>>")
    asking = clients.join(linked, "client_id", "left").select("client_id", "features", F.coalesce("linked", none).alias("linked"))
    asking = write_scratch(asking, "clients")

    order = Window.partitionBy("client_id").orderBy(F.desc("affinity"), "article_id")
    tasks = 2 * clients.sparkSession.sparkContext.defaultParallelism
    waiting, best, seen = asking.withColumn("least", F.lit(-1.0).cast("float")), None, 0
    while True:
        until = max(FIRST, 2 * seen)
        found = _scored(_visits(waiting.repartition(tasks), highest, seen, until, top), blocks, width)
        found = found.join(links, ["client_id", "article_id"], "left_anti")
        found = found if best is None else found.union(best.drop("rank"))
        best = write_scratch(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top), "best")
        seen = until
        # Who had a lowest affinity to keep has now scored all that could exceed it.
        least = best.where(F.col("rank") == top).select("client_id", F.col("affinity").alias("least"))
        open_ids = waiting.where("least < 0").drop("least")
        waiting = write_scratch(open_ids.join(least, "client_id", "left").fillna(-1.0, ["least"]), "waiting")
        if seen >= len(highest) or waiting.isEmpty():
            return best
