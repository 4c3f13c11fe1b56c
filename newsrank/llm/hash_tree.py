"""Shards chosen by weighted hash draws down a tree of regions and racks.

At each level every child draws a number from the row's id and the child's
name, divided by the child's weight; the smallest draw wins. A child's draw
depends on nothing else, so a changed weight moves rows only between that
child and its siblings, and all other subtrees keep theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, regions: int = 2, racks: int = 3) -> Tree:
    """Shards 0 to ``shards - 1`` of weight 1, dealt over regions and racks."""
    tree: Tree = {}
    for s in range(shards):
        rack = s * regions * racks // shards
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[s] = 1.0
    return tree


def with_new_region(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard in a region of its own.

    No other subtree's weight changes, so rows move into the new shard alone.
    """
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return tree | {f"region of {shard}": {f"rack of {shard}": {shard: weight}}}


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _draw(key: Column, name: str, weight: float) -> Column:
    """Exponentially distributed with rate ``weight``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(uniform) / F.lit(float(weight))


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` (null included) descends to."""

    def descend(node: dict, path: str) -> Column:
        children = [(n, c) for n, c in node.items() if _weight(c) > 0]
        ends = [descend(c, f"{path}/{n}") if isinstance(c, dict) else F.lit(n) for n, c in children]
        if len(children) == 1:
            return ends[0]
        draws = [F.struct(_draw(key, f"{path}/{n}", _weight(c)), F.lit(i)) for i, (n, c) in enumerate(children)]
        winner = F.array_min(F.array(*draws))["col2"]
        return F.element_at(F.array(*ends), winner + 1) if not isinstance(children[0][1], dict) else _case(winner, ends)

    return descend(tree, "").cast("int")


def _case(index: Column, ends: list[Column]) -> Column:
    chosen = F.when(index == 0, ends[0])
    for i, end in enumerate(ends[1:], 1):
        chosen = chosen.when(index == i, end)
    return chosen


def numbered(rows: DataFrame, group: str, order: str, blocks: int = 1024) -> DataFrame:
    """``rows`` with ``slot``: 0, 1, ... without gaps in each ``group``.

    Rows are numbered within hash blocks of a group, and a block starts where
    the blocks before it end. So a group of any size is spread over many tasks.
    """
    cut = rows.withColumn("_block", F.pmod(F.xxhash64(order), F.lit(blocks)))
    sizes = cut.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_block").orderBy(order)) - 1
    return (
        cut.withColumn("_within", within)
        .join(starts, [group, "_block"])
        .withColumn("slot", F.col("_start") + F.col("_within"))
        .drop("_block", "_within", "_start")
    )


def shards(docs: DataFrame, tree: Tree, grown: Tree, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot, grown_shard) of every document.

    ``size`` is the text's UTF-8 bytes plus 8 (null: none). Rows with a null
    id all share one shard. Texts are measured where they are read and never
    shuffled; only ids and texts are read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    measured = docs.select(
        id_col,
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col(id_col), tree).alias("shard"),
        shard_of(F.col(id_col), grown).alias("grown_shard"),
    )
    return numbered(measured, "shard", id_col)
