"""A Merkle manifest of a dataset: one digest that vouches for every row.

Rows of a group (a source of documents) are leaves in the order of their ids.
Their places come from bitmaps, not from sorting rows: each task sets the bits
of its ids in 64-bit words keyed by group and word, Spark merges the words of
all tasks, and a directory holds how many bits are set before each word. A
row's place is that number plus the bits before its own in its word. Only words
with a bit exist, so scattered ids cost no more than one word each.

From then on every level is a table of slot arrays, keyed by group and run:
``fanout`` digests side by side, hashed together into a slot of the next level.
Each level is ``fanout`` times smaller than the one below, and no key ever holds
more than one run, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.operators.ranking import row_number_within, running_total
from newsrank.sources.scratch import write_scratch

PATH = "array<struct<left:string,right:string>>"
#: The bit of an id in its word, and all bits before it; a null id has a word of its own.
BIT = "shiftleft(1L, cast(coalesce(id, 0) & 63 as int))"
EARLIER = "~shiftleft(-1L, cast(coalesce(id, 0) & 63 as int))"


def leaf(columns: Sequence[Column]) -> Column:
    """Digest of a row: of each value's length in bytes, a colon and the value,
    or a dash for a null."""
    texts = [c.cast("string") for c in columns]
    fields = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(f, F.lit("-")) for f in fields]), 256)


def fold(path: Column, digest: Column) -> Column:
    """The root that ``digest`` leads to with the siblings on its way up."""
    return F.aggregate(path, digest, lambda below, run: F.sha2(F.concat(run["left"], below, run["right"]), 256))


def siblings(path: Column) -> Column:
    """All siblings on the way up, joined."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), "")


def with_places(leaves: DataFrame) -> DataFrame:
    """``leaves`` (group, id, ...) with ``at``, the place of the row's id in its
    group, and ``size``, the number of places there."""
    word = F.shiftright("id", 6)
    words = leaves.groupBy("group", word.alias("word")).agg(F.bit_or(F.expr(BIT)).alias("bits"))
    words = write_scratch(words, "bitmaps")
    sizes = words.groupBy(F.col("group").alias("g")).agg(F.sum(F.bit_count("bits")).alias("size"))
    order = [F.col("word").asc_nulls_first()]
    directory = running_total(words, ["group"], order, "before", weight=F.bit_count("bits"))
    directory = directory.join(sizes, F.col("group").eqNullSafe(F.col("g"))).select("g", F.col("word").alias("w"), "bits", "before", "size")
    at = F.col("before") + F.bit_count(F.col("bits").bitwiseAND(F.expr(EARLIER)))
    own = F.col("group").eqNullSafe(F.col("g")) & word.eqNullSafe(F.col("w"))
    return leaves.join(directory, own).select(*leaves.columns, at.alias("at"), "size")


def _run(at: str, fanout: int) -> Column:
    return F.floor(F.col(at) / fanout)


def _level(nodes: DataFrame, fanout: int) -> DataFrame:
    """The runs of ``nodes``: their slots side by side and the digest of all."""
    slot = F.col("at") % fanout
    slots = F.array(*[F.min(F.when(slot == i, F.col("digest"))) for i in range(fanout)])
    runs = nodes.groupBy("group", "size", _run("at", fanout).alias("run")).agg(slots.alias("slots"))
    return runs.withColumn("digest", F.sha2(F.array_join("slots", ""), 256))


def _beside(at: str, slots: str, fanout: int) -> Column:
    """What stands left and right of place ``at`` in its run."""
    slot = (F.col(at) % fanout).cast("int")
    left, right = F.slice(slots, F.lit(1), slot), F.slice(slots, slot + 2, F.lit(fanout))
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _climb(nodes: DataFrame, at: str, runs: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` with the top and the path that they reach through ``runs``."""
    over = runs.select(
        F.col("group").alias("_group"), F.col("run").alias("_run"), F.col("slots").alias("_slots"), "top", F.col("path").alias("_path")
    )
    joined = nodes.join(over, F.col("group").eqNullSafe(F.col("_group")) & (_run(at, fanout) == F.col("_run")))
    path = F.concat(F.array(_beside(at, "_slots", fanout)), "_path")
    return joined.select(*nodes.columns, "top", path.alias("path"))


def with_paths(nodes: DataFrame, fanout: int, beyond=None) -> DataFrame:
    """``nodes`` (group, size, at, digest, ...) with ``top``, the digest that
    their group comes down to, and ``path``, their siblings on the way there.

    ``beyond`` turns the table (group, top) into (group, top, path) with another
    top and the siblings on the way from the old one to it.
    """
    most = nodes.agg(F.max("size")).head()[0] or 0
    level, levels, reach = nodes.select("group", "size", "at", "digest"), [], 1
    tops = [level.where("size = 1").groupBy("group").agg(F.min("digest").alias("top"))]
    while reach < most:
        levels.append(write_scratch(_level(level.where(F.col("size") > reach), fanout), "level"))
        reach *= fanout
        level = levels[-1].select("group", "size", F.col("run").alias("at"), "digest")
        tops.append(level.where(F.col("size") <= reach).select("group", F.col("digest").alias("top")))
    ends = reduce(DataFrame.union, tops)
    ends = beyond(ends) if beyond else ends.withColumn("path", F.array().cast(PATH))
    ends = ends.select(F.col("group").alias("_group"), "top", "path")

    def ended(part: DataFrame) -> DataFrame:
        return part.join(ends, F.col("group").eqNullSafe(F.col("_group"))).drop("_group")

    above = None
    for runs in reversed(levels):
        found = ended(runs.where(F.col("size") <= reach))
        if above is not None:
            found = found.unionByName(_climb(runs.where(F.col("size") > reach), "run", above, fanout))
        above = write_scratch(found, "paths")
        reach //= fanout
    alone = ended(nodes.where("size = 1"))
    return alone if above is None else alone.unionByName(_climb(nodes.where("size > 1"), "at", above, fanout))


def manifest(leaves: DataFrame, fanout: int = 16) -> DataFrame:
    """``leaves`` (group, id, digest, ...) with ``top``, their group's digest,
    ``root``, that of the whole dataset, and ``path``, the siblings up to it.

    A row is intact if ``fold(path, digest)`` is the root. Groups are ordered by
    name, null first. A group holds one leaf for each id, null included: of rows
    that share an id, the smallest digest. Equal rows therefore all prove intact
    with the same path, and a different row under an id that is taken doesn't.
    An empty table gives an empty one.
    """

    def to_root(tops: DataFrame) -> DataFrame:
        placed = write_scratch(row_number_within(tops, [], [F.col("group").asc_nulls_first()], "place"), "tops")
        nodes = placed.select(
            F.lit(0).alias("group"), F.lit(placed.count()).alias("size"), (F.col("place") - 1).alias("at"),
            F.col("top").alias("digest"), F.col("group").alias("name"),
        )
        return with_paths(nodes, fanout).select(
            F.col("name").alias("group"), F.struct(F.col("digest").alias("group"), F.col("top").alias("root")).alias("top"), "path"
        )

    placed = write_scratch(with_places(leaves), "places")
    found = with_paths(placed, fanout, to_root)
    return found.select(*leaves.columns, F.col("top.group").alias("top"), F.col("top.root").alias("root"), "path")
