import zlib
from collections import Counter

from pyspark.sql import functions as F

from llm.corpus import odd_rows, table
from newsrank.llm.hash_tree import even_tree, shard_of, shards, with_new_region


def placed(spark, n, tree):
    return {r.id: r.shard for r in spark.range(n).select("id", shard_of(F.col("id"), tree).alias("shard")).collect()}


def test_shares_follow_weights_and_growth_moves_rows_into_the_new_shard_alone(spark):
    tree = even_tree(24)
    assert sorted(s for racks in tree.values() for found in racks.values() for s in found) == list(range(24))
    before, after = placed(spark, 48_000, tree), placed(spark, 48_000, with_new_region(tree))
    assert all(1700 < n < 2300 for n in Counter(before.values()).values()) and len(set(before.values())) == 24
    moved = [after[i] for i in before if after[i] != before[i]]
    assert set(moved) == {24} and 1700 < len(moved) < 2150


def test_a_changed_weight_moves_rows_only_to_or_from_its_subtrees(spark):
    tree = even_tree(24)
    heavier = {r: {k: dict(s) for k, s in racks.items()} for r, racks in tree.items()}
    heavier["region0"]["rack0"][0] = 3.0
    before, after = placed(spark, 20_000, tree), placed(spark, 20_000, heavier)
    for i, shard in before.items():
        if after[i] != shard:
            assert after[i] in [s for found in heavier["region0"].values() for s in found]


def test_rows_of_odd_documents(spark):
    rows = odd_rows() + [(None, "x")]
    tree = even_tree(24)
    got = shards(table(spark, rows), tree, with_new_region(tree)).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert shards(table(spark, []), tree, tree).count() == 0
