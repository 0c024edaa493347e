"""Shards of equal size by k-d tree partitioning, with native Spark operations only.

The tree splits the documents along the widest of their metadata dimensions at the weighted
median, again and again, until every leaf is one shard. All nodes of a level are split together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from smogcast.session import materialize

STEP_BITS = 10  # a median is searched by so many bits of the key at a time
COORDINATE_BITS = 30
TIE_BITS = 32
GRAIN = 100  # a group of equal texts above a shard's size over this may be divided
SLOT_BLOCKS = 64


@dataclass
class Node:
    """A part of the tree that becomes ``shards`` shards, numbered from ``first`` on."""

    first: int
    shards: int
    key: str = ""
    cut: int = 0


def _spread(table: DataFrame, dims: list[str], nodes: list[Node]) -> None:
    """Choose each node's widest dimension."""
    bounds = table.groupBy("node").agg(*(F.expr(f"max({d}) - min({d})").alias(d) for d in dims)).collect()
    widest = {r["node"]: max(dims, key=lambda d: r[d]) for r in bounds}
    for node in nodes:
        node.key = widest.get(node.first, dims[0])


def _medians(table: DataFrame, nodes: list[Node]) -> None:
    """Set each node's cut so that the keys below it hold the share of its first half of shards.

    Weights are summed by ranges of the key, and the range that holds the median is divided again.
    A step returns at most 2^STEP_BITS sums for each node, whatever the size of the table.
    """
    goal: dict[int, float] = {}
    low = {n.first: 0 for n in nodes}
    open_nodes, bits = list(nodes), COORDINATE_BITS + TIE_BITS
    while open_nodes and bits > 0:
        width = max(bits - STEP_BITS, 0)
        key = start = F.lit(None).cast("long")
        for n in open_nodes:
            at = F.col("node") == n.first
            key, start = F.when(at, F.col(n.key)).otherwise(key), F.when(at, F.lit(low[n.first])).otherwise(start)
        inside = table.select("node", "weight", (key - start).alias("key")).where(f"key >= 0 and key < {1 << bits}")
        sums: dict[int, list] = {n.first: [] for n in open_nodes}
        for r in (inside.groupBy("node", F.shiftright("key", width).alias("part"))
                  .agg(F.sum("weight").alias("weight"), F.count("*").alias("n")).collect()):
            sums[r["node"]].append((r["part"], r["weight"], r["n"]))
        still = []
        for n in open_nodes:
            parts = sorted(sums[n.first])
            goal.setdefault(n.first, sum(w for _, w, _ in parts) * (n.shards // 2) / n.shards)
            base = low[n.first]
            for part, weight, rows in parts:
                if goal[n.first] < weight:
                    low[n.first] = base + (part << width)
                    # The last key goes to the side that it leaves more even.
                    n.cut = low[n.first] + ((1 << width) if goal[n.first] * 2 >= weight else 0)
                    if rows > 1 and width:
                        still.append(n)
                    break
                goal[n.first] -= weight
                n.cut = base + (part + 1 << width)
        open_nodes, bits = still, width


def shard_documents(documents: DataFrame, shards: int, dimensions: dict[str, Column] | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every document to one of ``shards`` shards of nearly equal size.

    Returns ``(id_col, size, text_crc32, shard, slot)`` per row: the bytes of the text plus 8, its
    CRC-32, and the place in the shard, without gaps from 0. ``dimensions`` are numbers to split
    by; the default is the length of the text and the least id among its copies. They should be
    the same for equal texts, which then stay in one shard, unless a group is so large that the
    sizes need it to be divided.

    Texts are not shuffled. A null text has no bytes and is equal to an empty one. Null ids are
    allowed; repeated rows are copies; other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = materialize(documents.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 8).cast("long").alias("weight"),
        F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text).alias("text_hash"),
        *(c.cast("double").alias(f"own_{i}") for i, c in enumerate((dimensions or {}).values()))), "shard-sizes")
    total = sized.agg(F.sum("weight")).first()[0] or 0
    grain = max(total // (shards * GRAIN), 1)
    groups = sized.groupBy("text_hash").agg(
        F.min("id").alias("first_id"), F.when(F.count("*") > 1, F.ceil(F.sum("weight") / grain)).otherwise(1).alias("parts"))
    placed = sized.join(groups, "text_hash")
    values = ({"length": F.log2("weight"), "first": F.coalesce(F.col("first_id").cast("double"), F.lit(0.0))}
              if not dimensions else {name: F.coalesce(f"own_{i}", F.lit(0.0)) for i, name in enumerate(dimensions)})
    dims = [f"dim_{i}" for i in range(len(values))]
    placed = materialize(placed.select("id", "weight", "crc", "text_hash", "parts",
                                       *(v.alias(d) for d, v in zip(dims, values.values()))), "shard-points")

    bounds = placed.agg(*(f(d) for d in dims for f in (F.min, F.max))).first()
    part = F.pmod(F.xxhash64("id"), F.col("parts")) * (1 << 12) / F.col("parts")
    tie = F.shiftleft(F.pmod("text_hash", F.lit(1 << 20)), 12) + F.floor(part)
    keys = []
    for i, d in enumerate(dims):
        least, most = bounds[2 * i] or 0.0, bounds[2 * i + 1] or 0.0
        unit = (F.col(d) - least) / ((most - least) or 1.0)
        keys.append((F.shiftleft(F.floor(unit * ((1 << COORDINATE_BITS) - 1)), TIE_BITS) + tie).alias(d))
    table = materialize(placed.select("id", "weight", "crc", *keys), "shard-keys")

    node: Column = F.lit(0)
    leaves = [Node(0, shards)]
    while any(n.shards > 1 for n in leaves):
        split = [n for n in leaves if n.shards > 1]
        level = table.withColumn("node", node)
        _spread(level, dims, split)
        _medians(level, split)
        now = node
        for n in split:
            second = (now == n.first) & (F.col(n.key) >= n.cut)
            node = F.when(second, n.first + n.shards // 2).otherwise(node)
        leaves = [n for n in leaves if n.shards == 1] + [x for n in split for x in (
            Node(n.first, n.shards // 2), Node(n.first + n.shards // 2, n.shards - n.shards // 2))]
        if any(n.shards > 1 for n in leaves):
            table = materialize(table.withColumn("shard", node).drop("node"), "shard-level")
            node = F.col("shard")
    dealt = table.withColumn("shard", node.cast("int")).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(SLOT_BLOCKS)))
    dealt = materialize(dealt.select("id", "weight", "crc", "shard", "block"), "shard-rows")
    before = (dealt.groupBy("shard", "block").count().withColumn("before", F.sum("count").over(
        Window.partitionBy("shard").orderBy("block")) - F.col("count")).drop("count"))
    own = F.row_number().over(Window.partitionBy("shard", "block").orderBy("id", "crc")) - 1
    return dealt.withColumn("own", own).join(before, ["shard", "block"]).select(
        F.col("id").alias(id_col), F.col("weight").alias("size"), F.col("crc").alias("text_crc32"), "shard",
        (F.col("before") + F.col("own")).cast("long").alias("slot"))
