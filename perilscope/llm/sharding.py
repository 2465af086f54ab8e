"""Place documents on shards by descending a weighted tree of regions, racks and shards.

At each level a document draws a number for every child from a hash of its id and the child's
name, scaled by the child's weight, and follows the best draw.  Draws of different children are
independent, so a changed weight moves documents only into or out of the subtree it belongs to.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


@dataclass(frozen=True)
class Node:
    """A shard (with a number) or a group of nodes, whose weight is the sum of theirs."""

    name: str
    children: tuple["Node", ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def cluster(shards: int, base: int = 16, racks: int = 2, per_rack: int = 2) -> Node:
    """Up to ``base`` shards fill regions of equal racks; each further one is a region of its own,
    so that adding it changes no weight elsewhere and moves documents only onto it."""
    regions, size = [], racks * per_rack
    for first in range(0, min(shards, base), size):
        numbers = range(first, min(first + size, shards, base))
        parts = [Node(f"rack{n}", tuple(Node(f"shard{s}", shard=s) for s in numbers if s // per_rack == n))
                 for n in sorted({s // per_rack for s in numbers})]
        regions.append(Node(f"region{first // size}", tuple(parts)))
    regions += [Node(f"added{s}", (Node(f"shard{s}", shard=s),)) for s in range(base, shards)]
    return Node("root", tuple(regions))


def draw(key: Column, name: Column, weight: Column) -> Column:
    """An exponential waiting time of rate ``weight``; the smallest of several wins."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, name), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def inner_nodes(root: Node) -> tuple[list[list[tuple[int, str, float]]], int]:
    """The children (number, name, weight) of every group of the tree, by the group's number, and the tree's depth.

    The root has number 0; a shard's number is minus its own, less 1.
    """
    groups, table, depth, level = [root], [], 0, [root]
    for group in groups:
        table.append([])
        for child in group.children:
            table[-1].append((len(groups) if child.children else -1 - child.shard, child.name, float(child.weight)))
            if child.children:
                groups.append(child)
    while any(node.children for node in level):
        depth, level = depth + 1, [child for node in level for child in node.children]
    return table, depth


def place(key: Column, root: Node) -> Column:
    """The shard number that the key reaches from the root of a tree.

    Each step draws among the children of the group it has reached, so the work is that of one path.
    """
    table, depth = inner_nodes(root)
    groups = F.from_json(F.lit(json.dumps([[{"node": n, "name": name, "weight": w} for n, name, w in children] for children in table])),
                         "array<array<struct<node:int,name:string,weight:double>>>")

    def step(node: Column, _: Column) -> Column:
        draws = F.transform(F.get(groups, node), lambda c, i: F.struct(draw(key, c["name"], c["weight"]).alias("draw"), i, c["node"].alias("node")))
        return F.when(node < 0, node).otherwise(F.array_min(draws)["node"])

    return -1 - F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(0), step)


def with_slots(rows: DataFrame, groups: int) -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    Rows are numbered within ``groups`` hash groups of each shard, then shifted by the sizes of the
    groups before; only those sizes, one per shard and group, meet in one place.
    """
    grouped = rows.withColumn("_group", F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(groups)))
    sizes = grouped.groupBy("shard", "_group").count()
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("shard", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    inside = Window.partitionBy("shard", "_group").orderBy("doc_id", "text_crc32")
    numbered = grouped.withColumn("_slot", F.row_number().over(inside) - 1)
    return (numbered.join(shifts, ["shard", "_group"])
            .withColumn("slot", F.col("_shift") + F.col("_slot")).drop("_group", "_shift", "_slot"))


def place_documents(docs: DataFrame, shards: int = 16, rows_per_group: int = 20_000) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every row of ``docs``.

    The id and the number of shards alone decide the shard, and one more shard (``grown_shard``)
    takes documents only into itself.  ``size`` is the text's UTF-8 bytes plus 1; a null text has
    no bytes.  Rows with equal ids share a shard and get slots of their own.  Other columns are
    ignored.
    """
    text, key = F.coalesce("text", F.lit("")), F.col("doc_id")
    rows = docs.select(key, (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"),
                       place(key, cluster(shards)).alias("shard"), place(key, cluster(shards + 1)).alias("grown_shard"))
    groups = docs.count() // (rows_per_group * shards) + 1
    return with_slots(rows, groups).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
