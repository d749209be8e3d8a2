"""A Merkle manifest of a table of documents, and proofs that a document belongs to it.

Every document is a leaf, the SHA-256 of its columns. Per source, leaves ascend by id; ``FAN`` neighbours at
a time are hashed into a node until one is left. The sources' nodes, in order of source, are hashed
likewise into the root. Its siblings on the way up prove that a document belongs to the root.

Trees are cut into blocks: aligned subtrees of ``LEVELS`` levels, whose roots are the leaves of the next
blocks. One task builds one block at a time, so memory is bounded however many documents a source has.
A block's digests are stored in van Emde Boas order: the upper half of its levels comes first, then each of
the subtrees below, all of them laid out alike. ``places`` computes where a node stands, for building as
well as for reading siblings; nodes on one way up stand close together at every scale.

A null column hashes differently from an empty one. Null sources form one source, which comes first. Null
ids come first within a source. Rows with equal ids are in order of their leaves, and equal rows are leaves
of their own. An empty table gives no rows. Only the columns of ``documents`` are read, so others never clash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.session import stage

FAN = 3
#: Levels of a block above its leaves: at most 6,561 leaves and 315 KB of digests.
LEVELS = 8
SPAN = FAN**LEVELS
DIGEST = 32

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def nodes_of(height: int) -> int:
    """Nodes of a full tree with so many levels, the leaves' included."""
    return (FAN**height - 1) // (FAN - 1)


@lru_cache(maxsize=256)
def places(height: int, depth: int) -> np.ndarray:
    """Where the nodes at ``depth`` stand among all nodes of a full tree of ``height`` levels."""
    if height == 1:
        return np.zeros(1, int)
    upper = height // 2
    if depth < upper:
        return places(upper, depth)
    below = height - upper
    starts = nodes_of(upper) + np.arange(FAN**upper) * nodes_of(below)
    return (starts[:, None] + places(below, depth - upper)).ravel()


def height_of(leaves: int) -> int:
    """Levels of the smallest tree with so many leaves."""
    height = 1
    while FAN ** (height - 1) < leaves:
        height += 1
    return height


def hash_run(digests: list[bytes]) -> bytes:
    return sha256(b"".join(digests).hex().encode()).digest()


def build(leaves: list[bytes], height: int) -> bytes:
    """All digests of a tree over the leaves in van Emde Boas order; places without a node are zeros."""
    stored = np.zeros((nodes_of(height), DIGEST), np.uint8)
    level = leaves
    for depth in range(height - 1, -1, -1):
        stored[places(height, depth)[: len(level)]] = np.frombuffer(b"".join(level), np.uint8).reshape(-1, DIGEST)
        level = [hash_run(level[i : i + FAN]) for i in range(0, len(level), FAN)]
    return stored.tobytes()


@lru_cache(maxsize=1)
def stored_heights() -> dict[int, int]:
    """The levels of a stored tree by its number of bytes."""
    return {DIGEST * nodes_of(height): height for height in range(1, LEVELS + 2)}


def siblings(nodes: bytes, leaves: int, leaf: int) -> list[tuple[int, list[bytes]]]:
    """For every level from the leaf up, its place within its run and the run's other digests."""
    height, path, count = stored_heights()[len(nodes)], [], leaves
    for depth in range(height - 1, 0, -1):
        first = leaf - leaf % FAN
        run = places(height, depth)[first : min(first + FAN, count)].tolist()
        path.append((leaf - first, [nodes[DIGEST * p : DIGEST * (p + 1)] for p in run if p != run[leaf - first]]))
        leaf, count = leaf // FAN, -(-count // FAN)
    return path


def packed(path: list[tuple[int, list[bytes]]]) -> bytes:
    """A way up as bytes: for every level the place, the number of siblings, and their digests."""
    return b"".join(bytes([place, len(others)]) + b"".join(others) for place, others in path)


def unpacked(way: bytes) -> Iterator[tuple[int, list[bytes]]]:
    at = 0
    while at < len(way):
        place, count = way[at], way[at + 1]
        at += 2
        yield place, [way[at + DIGEST * i : at + DIGEST * (i + 1)] for i in range(count)]
        at += DIGEST * count


def fold(leaf: bytes, way: bytes) -> bytes:
    """The root that a leaf and its siblings lead to."""
    for place, others in unpacked(way):
        leaf = hash_run([*others[:place], leaf, *others[place:]])
    return leaf


def proof_digest(way: bytes) -> bytes:
    """One digest of all siblings on a way up, in order."""
    return hash_run([digest for _, others in unpacked(way) for digest in others])


def leaf_digest(text: Column) -> Column:
    """A document's leaf, with ``text`` in place of its own."""
    columns = [text if name == "text" else F.col(name) for name in FIELDS]
    texts = [column.cast("string") for column in columns]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*marked), 256))


def numbered(spark: SparkSession, rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Adds ``place``, counting each tree's rows from 0 in the given order.

    Rows are sorted across the cluster, counted per stretch of the order, and numbered within it, so a
    tree of any size is spread over many tasks.
    """
    stretched = rows.repartitionByRange(tree, *order).withColumn("stretch", F.spark_partition_id())
    stretched = stage(spark, stretched, "manifest_order")
    earlier = Window.partitionBy(tree).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = stretched.groupBy(tree, "stretch").agg(F.count("*").alias("rows"))
    counts = counts.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    within = F.row_number().over(Window.partitionBy(tree, "stretch").orderBy(*order)) - 1
    placed = stretched.withColumn("within", within).join(counts.drop("rows"), [tree, "stretch"])
    return placed.withColumn("place", F.col("before") + F.col("within")).drop("stretch", "within", "before")


def blocks_of(leaves: DataFrame) -> DataFrame:
    """The stored blocks over ``leaves`` (``tree``, ``place``, ``digest``), with their number of ``leaves``.

    A first block that is not full is a whole tree and only as high as it needs to be. All others have full height.
    """

    def run(group: pa.Table) -> pa.Table:
        ordered = group.sort_by("place")
        digests, first = ordered["digest"].to_pylist(), ordered["block"][0].as_py() == 0
        nodes = build(digests, height_of(len(digests)) if first else LEVELS + 1)
        columns = [ordered["tree"][:1], ordered["block"][:1], [len(digests)], [nodes[:DIGEST]], [nodes]]
        return pa.table(columns, ["tree", "block", "leaves", "root", "nodes"])

    cut = leaves.select("tree", F.expr(f"place div {SPAN}").alias("block"), "place", "digest")
    columns = "tree string, block long, leaves long, root binary, nodes binary"
    return cut.groupBy("tree", "block").applyInArrow(run, columns)


def tiers_of(spark: SparkSession, leaves: DataFrame) -> list[DataFrame]:
    """The blocks over the leaves, over those blocks' roots, and so on until every tree has one root."""
    tiers = []
    while True:
        tiers.append(stage(spark, blocks_of(leaves), "manifest_blocks"))
        if not tiers[-1].filter("block > 0").head(1):
            return tiers
        leaves = tiers[-1].select("tree", F.col("block").alias("place"), F.col("root").alias("digest"))
        unfinished = tiers[-1].filter("block > 0").select("tree").distinct()
        leaves = leaves.join(unfinished, "tree", "left_semi")


def ways_down(spark: SparkSession, tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree``, ``block`` and ``way``, the siblings above each of the lowest blocks.

    ``above`` gives the ``way`` above each tree.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ways = [packed(siblings(row["nodes"], row["leaves"], i)) + row["way"] for i in range(row["leaves"])]
                blocks = [row["block"] * SPAN + i for i in range(row["leaves"])]
                trees = [row["tree"]] * row["leaves"]
                yield pa.RecordBatch.from_arrays([*map(pa.array, (trees, blocks, ways))], ["tree", "block", "way"])

    ways = above.select("tree", F.lit(0).cast("long").alias("block"), "way")
    for tier in reversed(tiers[1:]):
        # trees that end in a lower tier have no block here and keep their way
        below = tier.join(ways, ["tree", "block"]).mapInArrow(run, "tree string, block long, way binary")
        ways = stage(spark, below.unionAll(ways.join(tier, ["tree", "block"], "left_anti")), "manifest_ways")
    return ways


class Manifest:
    """The stored tree of a table of documents.

    ``leaves`` has a row per document (``doc_id``, ``tree``, ``place``, ``digest``, and ``changed``, see
    ``build_manifest``); ``tiers`` holds the sources' blocks from the lowest up, ``top`` those over the
    sources' roots, and ``sources`` each source's place there.
    """

    def __init__(self, spark: SparkSession, leaves: DataFrame):
        self.spark = spark
        self.leaves = leaves
        self.tiers = tiers_of(spark, leaves)
        roots = self.tiers[0].filter("block = 0").select("tree", "root")
        for tier in self.tiers[1:]:
            higher = tier.filter("block = 0").select("tree", F.col("root").alias("higher"))
            roots = roots.join(higher, "tree", "left").select("tree", F.coalesce("higher", "root").alias("root"))
        named = roots.select(F.lit("").alias("all"), "tree", "root")
        placed = numbered(spark, named, "all", ["tree"])
        self.sources = stage(spark, placed.select("tree", "place", F.col("root").alias("digest")), "manifest_sources")
        self.top = tiers_of(spark, self.sources.select(F.lit("").alias("tree"), "place", "digest"))

    def root(self) -> bytes | None:
        """The digest of the whole table; none if it is empty."""
        row = self.top[-1].select("root").first()
        return bytes(row.root) if row else None

    def proofs(self) -> DataFrame:
        """Every document's ``leaf``, ``subroot`` and ``root``, its ``proof`` (a digest of all siblings up to
        the root) and the ``folded`` root, to which its ``changed`` leaf and those siblings lead."""

        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    ways = [packed(siblings(row["nodes"], row["leaves"], i)) + row["way"] for i in range(row["leaves"])]
                    at = [row["block"] * SPAN + i for i in range(row["leaves"])]
                    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(ways, pa.binary())], ["place", "way"])

        def prove(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
            block, found = blocks.to_pylist()[0], []
            for row in leaves.to_pylist():
                way = packed(siblings(block["nodes"], block["leaves"], row["place"] % SPAN)) + block["way"]
                found.append((row["digest"], block["subroot"], proof_digest(way), fold(row["changed"], way)))
            columns = [leaves["doc_id"], *zip(*found, strict=True)]
            return pa.table(columns, ["doc_id", "leaf", "subroot", "proof", "folded"])

        top = ways_down(self.spark, self.top, self.spark.createDataFrame([("", b"")], "tree string, way binary"))
        above = self.top[0].join(top, ["tree", "block"]).select("block", "leaves", "nodes", "way")
        above = self.sources.join(above.mapInArrow(spread, "place long, way binary"), "place")
        above = stage(self.spark, above, "manifest_ways")
        blocks = self.tiers[0].join(ways_down(self.spark, self.tiers, above), ["tree", "block"])
        blocks = blocks.join(above.select("tree", F.col("digest").alias("subroot")), "tree").drop("root")
        leaves = self.leaves.withColumn("block", F.expr(f"place div {SPAN}"))
        kind = leaves.schema["doc_id"].dataType.simpleString()
        together = leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
        columns = f"doc_id {kind}, leaf binary, subroot binary, proof binary, folded binary"
        return together.applyInArrow(prove, columns).withColumn("root", F.lit(self.root()))


def build_manifest(spark: SparkSession, documents: DataFrame, changed_text: Column | None = None) -> Manifest:
    """The manifest of ``documents``.

    ``changed_text`` is what each text reads like now; its leaf is kept as ``changed``, so that proofs can
    tell which documents no longer match the manifest. Without it, texts are as they were.
    """
    own = leaf_digest(F.col("text"))
    leaves = documents.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
        own.alias("digest"),
        (own if changed_text is None else leaf_digest(changed_text)).alias("changed"),
    )
    placed = numbered(spark, leaves, "tree", ["doc_id", "digest"])
    return Manifest(spark, stage(spark, placed, "manifest_leaves"))
