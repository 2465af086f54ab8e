"""Sharding: gapless slots, near-equal shards, and movement only onto an added shard."""

import math
import zlib
from collections import Counter

import xxhash

from pyspark.sql import functions as F

from perilscope.llm.sharding import Node, cluster, place, place_documents


def test_rows_shards_and_slots(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 7 > 0, F.repeat(F.lit("é"), (F.col("id") % 50).cast("int"))).alias("text"), F.lit(1).alias("shard"))
    docs = docs.unionByName(docs.limit(20))
    rows = place_documents(docs, rows_per_group=30).collect()
    assert len(rows) == 4020
    for r in rows[:500]:
        text = ("é" * (r.doc_id % 50) if r.doc_id % 7 else "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(16)) and max(counts.values()) < 2 * min(counts.values())
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {16} and 100 < len(moved) < 400
    assert place_documents(docs.limit(0)).count() == 0


def test_weights_decide_shares_and_confine_movement(spark):
    def tree(weight):
        return Node("root", (Node("a", (Node("a0", shard=0, own_weight=weight), Node("a1", shard=1))), Node("b", (Node("b0", shard=2), Node("b1", shard=3)))))

    rows = spark.range(8000).select(place(F.col("id"), tree(1.0)).alias("before"), place(F.col("id"), tree(3.0)).alias("after")).collect()
    shares = Counter(r.after for r in rows)
    assert abs(shares[0] / 8000 - 0.5) < 0.03
    assert all(r.after in (0, 1) for r in rows if r.after != r.before)
    assert {r.shard for r in spark.range(500).select(place(F.col("id"), cluster(3)).alias("shard")).collect()} == {0, 1, 2}


def plain_place(key, node):
    """The same descent in plain Python."""
    while node.children:
        def wait(child):
            seed = xxhash.xxh64(key.to_bytes(8, "little"), seed=42).intdigest()
            bits = xxhash.xxh64(child.name.encode(), seed=seed).intdigest() >> 11
            return -math.log((bits + 0.5) / 2 ** 53) / child.weight
        node = min(node.children, key=wait)
    return node.shard


def test_placement_in_small_and_large_trees(spark):
    for shards in (1, 16, 17, 1000):
        tree = cluster(shards, base=960 if shards == 1000 else 16, racks=8 if shards == 1000 else 2, per_rack=4 if shards == 1000 else 2)
        got = {r.id: r.shard for r in spark.range(2000).select("id", place(F.col("id"), tree).alias("shard")).collect()}
        assert got == {i: plain_place(i, tree) for i in range(2000)}
