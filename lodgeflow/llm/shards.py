"""Shards of near-equal size by a k-d tree over document metadata.

Documents are points with three dimensions: language, source and size. Starting from all of them,
the tree is split at the weighted median of its widest dimension, each side getting the bytes of
the shards it stands for, until every leaf is one shard. So a shard holds documents that are alike,
and all shards are nearly equal in bytes. Languages and sources have no order of their own; hashes
give them one.

Documents with equal texts stay together, at the least of their languages and sources. Only texts
whose copies exceed a tenth of a shard are dealt out in pieces of that size, as no shard could
hold them evenly otherwise.

A null text counts as empty, null languages and sources as values of their own. Ids must be
distinct; an empty table gives no rows.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.order import with_running_total
from lodgeflow.session import stage

#: The largest piece of equal texts, as a part of a shard; the histogram's bins when a median is
#: searched; and the part of a node's bytes by which a cut may miss the median.
PIECES_PER_SHARD = 10
BINS = 1024
TOLERANCE = 0.0002

DIMENSIONS = ("by_language", "by_source", "by_size")


class Node(NamedTuple):
    """A part of the tree: its first shard, how many it stands for, and where it is split."""

    first: int
    shards: int
    dimension: str = ""
    cut: int = 0


Tree = dict[int, Node]


def node_of(tree: Tree, at: int = 1) -> Column:
    """The number of the node that a row falls into; node ``i`` has children ``2i`` and ``2i + 1``."""
    node = tree[at]
    if not node.dimension:
        return F.lit(at)
    return F.when(F.col(node.dimension) < node.cut, node_of(tree, 2 * at)).otherwise(node_of(tree, 2 * at + 1))


def by_node(values: dict[int, Column]) -> Column:
    """A value that depends on the row's node."""
    chosen = F.lit(None)
    for at, value in values.items():
        chosen = F.when(F.col("node") == at, value).otherwise(chosen)
    return chosen


@dataclass
class Search:
    """The range of a node's widest dimension in which its cut lies: bins from ``low`` on."""

    dimension: str
    low: int
    width: int
    below: int
    total: int
    wanted: float

    def bin(self) -> Column:
        return F.call_function("div", F.col(self.dimension) - self.low, F.lit(self.width))

    def narrow(self, bins: list[tuple[int, int]]) -> int | None:
        """The cut, once the bin that reaches the wanted bytes is small; else searches that bin."""
        for at, size in sorted(bins):
            if self.below + size >= self.wanted:
                start = self.low + at * self.width
                if size <= self.total * TOLERANCE or self.width == 1:
                    nearer_end = self.below + size - self.wanted < self.wanted - self.below
                    return start + self.width * nearer_end
                self.low, self.width = start, self.width // BINS + 1
                return None
            self.below += size
        return self.low + BINS * self.width


def split_nodes(units: DataFrame, tree: Tree, waiting: list[int]) -> None:
    """Splits the waiting nodes at their weighted medians, all in the same few passes.

    A pass sums the bytes in equal bins of each node's range; the driver gets ``BINS`` sums a node.
    """
    placed = units.withColumn("node", node_of(tree)).filter(F.col("node").isin(waiting))
    ends = [f(d).alias(f"{end}_{d}") for d in DIMENSIONS for end, f in (("low", F.min), ("high", F.max))]
    searches = {}
    for row in placed.groupBy("node").agg(F.sum("bytes").alias("bytes"), *ends).collect():
        spread = {d: row[f"high_{d}"] - row[f"low_{d}"] for d in DIMENSIONS}
        widest = max(DIMENSIONS, key=spread.__getitem__)
        node = tree[row["node"]]
        wanted = row["bytes"] * (node.shards // 2) / node.shards
        width = spread[widest] // BINS + 1
        searches[row["node"]] = Search(widest, row[f"low_{widest}"], width, 0, row["bytes"], wanted)
    cuts = dict.fromkeys(waiting, (DIMENSIONS[0], 0))
    while searches:
        bins = by_node({k: s.bin() for k, s in searches.items()})
        counted = placed.withColumn("bin", bins).filter(F.col("bin").between(0, BINS - 1))
        sums = defaultdict(list)
        for row in counted.groupBy("node", "bin").agg(F.sum("bytes").alias("bytes")).collect():
            sums[row["node"]].append((row["bin"], row["bytes"]))
        for k, search in list(searches.items()):
            cut = search.narrow(sums[k])
            if cut is not None:
                cuts[k] = search.dimension, cut
                del searches[k]
    for k, (dimension, cut) in cuts.items():
        first, shards = tree[k].first, tree[k].shards
        tree[k] = Node(first, shards, dimension, cut)
        tree[2 * k] = Node(first, shards // 2)
        tree[2 * k + 1] = Node(first + shards // 2, shards - shards // 2)


def point(value: Column) -> Column:
    """A dimension's coordinate: 30 bits of the value, then 32 that tell equal values apart."""
    apart = F.shiftrightunsigned(F.xxhash64("text_key", "piece"), 32)
    return F.shiftleft(value.cast("long"), 32) + apart


def shard_documents(spark: SparkSession, documents: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id``, ``size`` in bytes, ``text_crc32``, ``shard``, and the gapless ``slot`` in the shard."""
    text = F.coalesce("text", F.lit(""))
    given = documents.select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    )
    given = stage(spark, given, "shard_sizes")
    most = max(1, (given.agg(F.sum("size")).first()[0] or 0) // (shards * PIECES_PER_SHARD))
    copies = given.groupBy("text_key").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    # at most `shards * PIECES_PER_SHARD` texts can be so frequent
    frequent = copies.filter((F.col("bytes") > most) & (F.col("n") > 1))
    dealt = given.join(F.broadcast(frequent.select("text_key", "bytes")), "text_key", "left")
    pieces = F.coalesce(F.ceil(F.col("bytes") / most), F.lit(1))
    dealt = dealt.withColumn("piece", F.pmod(F.xxhash64("doc_id"), pieces)).drop("bytes")
    units = dealt.groupBy("text_key", "piece").agg(
        F.sum("size").alias("bytes"),
        F.min("lang").alias("lang"),
        F.min("source").alias("source"),
        F.max("size").alias("size"),
    )
    hashed = lambda name: F.shiftrightunsigned(F.xxhash64(name), 34)
    units = units.select(
        "text_key",
        "piece",
        "bytes",
        point(hashed("lang")).alias("by_language"),
        point(hashed("source")).alias("by_source"),
        point(F.log2("size") * 2**25).alias("by_size"),
    )
    units = stage(spark, units, "shard_units")
    tree: Tree = {1: Node(0, shards)}
    while waiting := [k for k, node in tree.items() if node.shards > 1 and not node.dimension]:
        split_nodes(units, tree, waiting)
    shard = units.withColumn("node", node_of(tree)).select(
        "text_key", "piece", by_node({k: F.lit(n.first) for k, n in tree.items()}).alias("shard")
    )
    placed = dealt.join(shard, ["text_key", "piece"]).select("doc_id", "size", "text_crc32", "shard")
    return with_running_total(placed, "shard", "doc_id", F.lit(1), "slot")
