"""Near-duplicate embeddings by NN-descent.

Vectors are linked when their cosine reaches ``COSINE``. Crowds of almost equal vectors come first:
vectors in the same cells of random hyperplanes join the ball of the cell's first vector if they
lie within half the linking angle of it. All members of a ball are then linked with each other,
and balls stand for their members from there on, so a crowd of any size costs one comparison each.
Loose groups, whose members are linked but further apart, are gathered next: where a vector has ``CROWD``
others linked to it in its cell, they join its ball. Links inside such a ball are counted, not assumed.

The neighbour graph of the balls starts from random cells and is refined by comparing the
neighbours of each node with each other, keeping each node's nearest. A node whose whole list is
within reach gets a longer one. Descent ends when a round finds no new neighbour within reach. An
audit compares a sample of nodes with all others. New random cells are added and the descent goes on while
too many of their neighbours are missing, or while the last cells still led to new ones anywhere in the table.

Links between balls follow from the distance of their centres and their radii where these decide;
otherwise their members are compared, block by block, which gives counts and no pairs.

Vectors that are null, empty, zero, or hold null or non-finite numbers are linked with nothing, nor
are vectors of different lengths. Ids must be distinct; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from lodgeflow.llm.graph import connected_components
from lodgeflow.session import stage

COSINE = 0.95
ANGLE = math.acos(COSINE)

#: Hyperplanes per cell and rounds of cells when balls are formed.
BALL_PLANES = 12
BALL_ROUNDS = 4
#: Vectors that make a loose group; smaller ones are compared pair by pair.
CROWD = 32

#: Random cells that start the graph, the nodes that a cell should hold, and the most compared.
CELL_ROUNDS = 8
CELL_NODES = 48
CELL_LIMIT = 256

NEIGHBOURS = 12
#: Nodes whose neighbours the audit finds by comparing them with all nodes, and the wanted share.
AUDIT_NODES = 400
LEAST_RECALL = 0.998

PAIRS = "a long, b long, cosine double, near boolean"
NODES = "struct(id, vector, radius)"


def unit(vectors: list[list[float]]) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    rows = np.array(vectors, np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def is_valid(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def within_reach(cosines: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Whether balls may have linked members, given their centres' cosines and the sums of radii."""
    return cosines >= np.cos(np.minimum(ANGLE + radii + 1e-9, np.pi))


def with_cell(points: DataFrame, planes: int, seed: int) -> DataFrame:
    """Adds ``cell``: the vector's length, and its side of each of some random hyperplanes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            lengths = np.array([len(v) for v in vectors], np.int64)
            cells = np.zeros(len(vectors), np.int64)
            for length in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == length)
                normals = np.random.default_rng([seed, length]).standard_normal((length, planes))
                sides = np.array([vectors[i] for i in at], np.float64) @ normals > 0
                cells[at] = sides @ (1 << np.arange(planes)) + (length << 32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], [*batch.schema.names, "cell"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.schema.fields)
    return points.mapInArrow(run, f"{fields}, cell long")


def angle_between(one: Column, other: Column) -> Column:
    @F.arrow_udf(DoubleType())
    def angle(x: pa.Array, y: pa.Array) -> pa.Array:
        pairs = zip(x.to_pylist(), y.to_pylist(), strict=True)
        cosines = [float(np.dot(*unit([a, b]))) for a, b in pairs]
        return pa.array(np.arccos(np.clip(cosines, -1, 1)), pa.float64())

    return angle(one, other)


def form_balls(spark: SparkSession, points: DataFrame) -> DataFrame:
    """``points`` with ``ball``, the id of the centre, and ``radius``, the angle to it."""
    centres = points.withColumn("crowded", F.lit(False))
    joined = None
    for seed in range(BALL_ROUNDS):
        celled = with_cell(centres, BALL_PLANES, seed)
        first = F.min_by(F.struct("id", "vector"), F.struct(~F.col("crowded"), "id"))
        met = celled.join(celled.groupBy("cell").agg(first.alias("first")), "cell")
        met = met.withColumn("radius", angle_between(F.col("vector"), F.col("first.vector")))
        joins = ~F.col("crowded") & (F.col("id") != F.col("first.id")) & (F.col("radius") < ANGLE / 2 - 1e-6)
        met = met.withColumn("ball", F.when(joins, F.col("first.id")).otherwise(F.col("id")))
        met = stage(spark, met.select("id", "vector", "crowded", "ball", "radius"), "balls")
        members = met.filter("ball != id").select("id", "vector", "ball", "radius")
        joined = members if joined is None else joined.unionAll(members)
        grown = members.select(F.col("ball").alias("id"), F.lit(True).alias("grown")).distinct()
        centres = met.filter("ball = id").join(grown, "id", "left")
        centres = centres.select("id", "vector", (F.col("crowded") | F.coalesce("grown", F.lit(False))).alias("crowded"))
    alone = centres.select("id", "vector", F.col("id").alias("ball"), F.lit(0.0).alias("radius"))
    return joined.unionAll(alone)


def gather_loose(spark: SparkSession, members: DataFrame) -> DataFrame:
    """``members`` of balls, with small balls joined to the ball of a vector that all their members are linked to.

    Rounds end when one moves less than a fiftieth of the balls that are left.
    """
    sizes = members.groupBy("ball").agg(F.count("*").alias("size"), F.max("radius").alias("own"))
    centres = members.filter("id = ball").select("ball", "vector").join(sizes.filter(F.col("size") < CROWD), "ball")
    centres = stage(spark, centres.select(F.col("ball").alias("id"), "vector", "own", F.lit(False).alias("loose")), "centres")
    moved, seed = None, BALL_ROUNDS
    while True:
        celled = with_cell(centres, BALL_PLANES, seed)
        first = F.min_by(F.struct("id", "vector", "loose"), F.struct(~F.col("loose"), "id"))
        met = celled.join(celled.groupBy("cell").agg(first.alias("first")), "cell").filter("id != first.id AND NOT loose")
        met = met.withColumn("away", angle_between(F.col("vector"), F.col("first.vector")))
        met = met.filter(F.col("away") + F.col("own") < ANGLE - 1e-6)
        met = stage(spark, met.select("id", F.col("first.id").alias("to"), "first.loose", "away"), "loose_members")
        crowds = met.groupBy("to").agg(F.count("*").alias("n"), F.first("loose").alias("known"))
        crowds = crowds.filter((F.col("n") >= CROWD) | F.col("known")).select("to")
        joins = met.join(crowds, "to").select("id", "to", "away")
        count = joins.count()
        if count:
            moved = joins if moved is None else moved.unionAll(joins)
            grown = joins.select(F.col("to").alias("id"), F.lit(True).alias("grown")).distinct()
            left = centres.join(joins, "id", "left_anti").join(grown, "id", "left")
            loose = F.col("loose") | F.coalesce("grown", F.lit(False))
            centres = stage(spark, left.select("id", "vector", "own", loose.alias("loose")), "centres")
        seed += 1
        if 50 * count <= centres.count():
            break
    if moved is None:
        return members
    placed = members.join(moved.select(F.col("id").alias("ball"), "to", "away"), "ball", "left")
    radius = F.col("radius") + F.coalesce("away", F.lit(0.0))
    return placed.select("id", "vector", F.coalesce("to", "ball").alias("ball"), radius.alias("radius"))


def compare_groups(groups: DataFrame, nearest: int) -> DataFrame:
    """Of each node in a group's ``nodes``: the nearest others, and all within reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for nodes in batch.column("nodes").to_pylist():
                rows = unit([n["vector"] for n in nodes])
                ids = np.array([n["id"] for n in nodes])
                radii = np.array([n["radius"] for n in nodes])
                cosines = rows @ rows.T
                np.fill_diagonal(cosines, -2)
                near = within_reach(cosines, radii[:, None] + radii)
                chosen = near.copy()
                top = np.argsort(-cosines, axis=1)[:, : min(nearest, len(ids) - 1)]
                np.put_along_axis(chosen, top, True, axis=1)
                a, b = np.nonzero(chosen)
                found.append((ids[a], ids[b], cosines[a, b], near[a, b]))
            if found:
                columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "cosine", "near"])

    return groups.select("nodes").mapInArrow(run, PAIRS)


def random_cells(balls: DataFrame, planes: int, seeds: range) -> DataFrame:
    """Groups of balls in the same cell, those of crowded cells dealt into several groups."""
    groups = None
    for seed in seeds:
        celled = with_cell(balls.select("id", "vector", "radius"), planes, seed)
        parts = celled.groupBy("cell").agg(F.ceil(F.count("*") / CELL_LIMIT).alias("parts"))
        part = F.pmod(F.xxhash64("id", F.lit(seed)), F.col("parts"))
        dealt = celled.join(parts, "cell").groupBy("cell", part).agg(F.collect_list(F.expr(NODES)).alias("nodes"))
        groups = dealt.select("nodes") if groups is None else groups.unionAll(dealt.select("nodes"))
    return groups.filter("size(nodes) > 1")


def nearest_lists(pairs: DataFrame) -> DataFrame:
    """Each node's list: its nearest, and beyond their number all within reach (``near``)."""
    pairs = pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.max("near").alias("near"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return pairs.withColumn("rank", rank).filter(F.col("near") | (F.col("rank") <= NEIGHBOURS))


def descend(spark: SparkSession, balls: DataFrame, lists: DataFrame) -> DataFrame:
    """Compare neighbours of neighbours until no new one within reach turns up."""
    known = lists.filter("near").count()
    while True:
        to = lists.select(F.col("a").alias("centre"), F.col("b").alias("id"))
        back = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("cosine"), "a"))
        of = lists.withColumn("back", back).filter(F.col("back") <= NEIGHBOURS)
        of = of.select(F.col("b").alias("centre"), F.col("a").alias("id"))
        itself = balls.select(F.col("id").alias("centre"), "id")
        around = to.unionAll(of).unionAll(itself).distinct().join(balls, "id")
        groups = around.groupBy("centre").agg(F.collect_list(F.expr(NODES)).alias("nodes"))
        pairs = compare_groups(groups.filter("size(nodes) > 1"), NEIGHBOURS // 3)
        pairs = pairs.unionAll(lists.select("a", "b", "cosine", "near"))
        lists = stage(spark, nearest_lists(pairs), "neighbour_lists")
        found = lists.filter("near").count()
        if found == known:
            return lists
        known = found


def audit(balls: DataFrame) -> DataFrame:
    """All neighbours within reach of a fixed sample of nodes, by comparing it with every node."""
    sample = balls.orderBy(F.xxhash64("id"), "id").limit(AUDIT_NODES).collect()
    by_length: dict[int, list] = {}
    for row in sample:
        by_length.setdefault(len(row["vector"]), []).append(row)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for length, chosen in by_length.items():
                alike = [r for r in rows if len(r["vector"]) == length]
                if not alike:
                    continue
                ids, others = (np.array([r["id"] for r in x]) for x in (chosen, alike))
                radii, more = (np.array([r["radius"] for r in x]) for x in (chosen, alike))
                cosines = unit([r["vector"] for r in chosen]) @ unit([r["vector"] for r in alike]).T
                near = within_reach(cosines, radii[:, None] + more) & (ids[:, None] != others)
                a, b = np.nonzero(near)
                columns = [pa.array(column) for column in (ids[a], others[b], cosines[a, b], near[a, b])]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "cosine", "near"])

    return balls.select("id", "vector", "radius").mapInArrow(run, PAIRS)


def neighbour_graph(spark: SparkSession, balls: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``cosine`` of the balls within reach of each other, both ways."""
    planes = max(1, round(math.log2(max(2, balls.count() / CELL_NODES))))
    wanted = stage(spark, audit(balls), "audited_neighbours")
    audited, known = wanted.count(), None
    seeds, lists = range(100, 100 + CELL_ROUNDS), None
    while True:
        started = compare_groups(random_cells(balls, planes, seeds), NEIGHBOURS)
        if lists is not None:
            started = started.unionAll(lists.select("a", "b", "cosine", "near"))
        lists = descend(spark, balls, stage(spark, nearest_lists(started), "neighbour_lists"))
        found = lists.filter("near").count()
        settled = found == 0 if known is None else known >= LEAST_RECALL * found
        if settled and wanted.join(lists, ["a", "b"], "left_semi").count() >= LEAST_RECALL * audited:
            both = lists.filter("near").select("a", "b", "cosine").unionAll(wanted.select("a", "b", "cosine"))
            both = both.unionAll(both.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))
            return both.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
        known = found
        seeds = range(seeds.stop, seeds.stop + CELL_ROUNDS)


def count_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The links of ball ``a``'s members into ball ``b``: ``ids`` of a block of them, and how many ``links`` each has."""
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / CELL_LIMIT))
    blocks = members.groupBy("ball", block).agg(F.collect_list("id").alias("ids"), F.collect_list("vector").alias("vectors"))
    met = pairs.join(blocks.select(F.col("ball").alias("a"), "ids", "vectors"), "a")
    met = met.join(blocks.select(F.col("ball").alias("b"), F.col("vectors").alias("others")), "b")

    @F.arrow_udf(ArrayType(LongType()))
    def links(vectors: pa.Array, others: pa.Array) -> pa.Array:
        rows = zip(vectors, others, strict=True)
        counts = [(unit(x.as_py()) @ unit(y.as_py()).T >= COSINE).sum(axis=1) for x, y in rows]
        return pa.array(counts, pa.list_(pa.int64()))

    return met.select("a", "b", "ids", links("vectors", "others").alias("links")).filter("exists(links, n -> n > 0)")


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, and ``component_id``, the smallest id that links lead to."""
    every = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    tight = stage(spark, form_balls(spark, every.filter(is_valid(F.col("vector")))), "tight_balls")
    members = stage(spark, gather_loose(spark, tight), "ball_members")
    sizes = members.groupBy("ball").agg(F.count("*").alias("size"), F.max("radius").alias("radius"))
    balls = members.filter("id = ball").select("id", "vector")
    balls = stage(spark, balls.join(sizes.withColumnRenamed("ball", "id"), "id"), "balls")
    graph = neighbour_graph(spark, balls)
    side = balls.select("id", "size", "radius")
    graph = graph.join(side.toDF("a", "size_a", "radius_a"), "a").join(side.toDF("b", "size_b", "radius_b"), "b")
    angle = F.acos(F.least("cosine", F.lit(1.0)))
    alone = (F.col("size_a") == 1) & (F.col("size_b") == 1)
    surely = F.when(alone, F.col("cosine") >= COSINE).otherwise(
        angle + F.col("radius_a") + F.col("radius_b") < ANGLE - 1e-6
    )
    graph = stage(spark, graph.select("a", "b", "size_b", alone.alias("alone"), surely.alias("all_linked")), "graph")
    sized = members.drop("radius").join(sizes, "ball")
    itself = sizes.filter(F.col("radius") >= ANGLE / 2 - 1e-6).select(F.col("ball").alias("a"), F.col("ball").alias("b"))
    unsure = graph.filter("NOT alone AND NOT all_linked").select("a", "b").unionAll(itself)
    some = stage(spark, count_members(unsure, sized), "member_links")
    whole = graph.filter("all_linked")
    links = whole.select("a", "b").unionAll(some.select("a", "b"))
    components = connected_components(spark, links).withColumnRenamed("id", "ball")
    from_balls = whole.groupBy(F.col("a").alias("ball")).agg(F.sum("size_b").alias("from_balls"))
    counted = some.select(F.explode(F.arrays_zip("ids", "links")).alias("member"))
    from_members = counted.groupBy(F.col("member.ids").alias("id")).agg(F.sum("member.links").alias("from_members"))
    placed = sized.join(components, "ball", "left").join(from_balls, "ball", "left").join(from_members, "id", "left")
    inside = F.when(F.col("radius") < ANGLE / 2 - 1e-6, F.col("size")).otherwise(0)  # else among the counted
    counts = inside - 1 + F.coalesce("from_balls", F.lit(0)) + F.coalesce("from_members", F.lit(0))
    placed = placed.select("id", counts.alias("n_links"), F.coalesce("component", "ball").alias("component"))
    placed = stage(spark, placed, "vector_links")
    first = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    found = placed.join(first, "component").select(F.col("id"), "n_links", "component_id")
    return every.select("id").join(found, "id", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
