"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of distinct word sequences; two are linked when their sets' Jaccard
similarity reaches the threshold. Candidates come from two small collections of hashes: a table
key pairs one of ``HALVES`` left halves with one of as many right halves, so ``HALVES ** 2`` tables
need only ``2 * HALVES * HASHES_PER_HALF`` minhashes. A pair of exactly 0.8 similarity meets in a
table with probability 0.9996, closer ones nearly always. Links are confirmed on the full sets.

Groups of any size are handled without forming their pairs. Equal sets are one class from the
start. Then every member of a table entry is compared with the entry's best-connected member alone,
which joins large groups of copies. Members that this leaves in
different components are compared in blocks, those outside the largest component with all others.

Documents with fewer words than a sequence has are one sequence as a whole. Null texts and texts
without words are linked with nothing. Ids must be distinct; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.graph import connected_components
from lodgeflow.llm.words import id_slices, mix, sequence_hashes, word_hashes
from lodgeflow.session import send_small_batches, stage

HALVES = 12
HASHES_PER_HALF = 3

#: Word sequences of the documents that a task compares at once, on either side.
BLOCK_SHINGLES = 100_000

SKETCH = "doc_id long, n_shingles long, key_1 long, key_2 long, halves array<long>"


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Each text's distinct word sequences, as sorted hashes."""
    words, starts = word_hashes(texts)
    runs = sequence_hashes(words, width)
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        count = end - start
        if 0 < count < width:
            yield sequence_hashes(words[start:end], count) ^ np.uint64(count)
        else:
            yield np.unique(runs[start : max(start, end - width + 1)])


def half_keys(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set, its left and right half keys, each of a few minhashes."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    seeds = mix(np.arange(1, 2 * HALVES * HASHES_PER_HALF + 1, dtype=np.uint64))
    keys = np.zeros((len(sets), 2 * HALVES), np.uint64)
    for i, seed in enumerate(seeds):
        # an odd factor permutes the 64-bit numbers
        least = np.minimum.reduceat(joined * (seed | np.uint64(1)) + seed, starts)
        half = i // HASHES_PER_HALF
        keys[:, half] = mix(keys[:, half] + least + np.uint64(half))
    return keys


def sketches(documents: DataFrame, width: int) -> DataFrame:
    """Each document's set size, a 128-bit key of its set, and its half keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in id_slices(batches):
            sets = [*shingle_sets(texts, width)]
            sizes = np.array([len(s) for s in sets])
            keys = [(int(mix(s).sum()), int(np.bitwise_xor.reduce(s))) for s in sets]
            halves = iter(half_keys([s for s in sets if len(s)]).view(np.int64).tolist() if sizes.any() else [])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    *(pa.array(np.array(k, np.uint64).view(np.int64)) for k in zip(*keys, strict=True)),
                    pa.array([next(halves) if n else None for n in sizes], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "key_1", "key_2", "halves"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, SKETCH)


def full_sets(documents: DataFrame, width: int) -> DataFrame:
    """Each document's whole set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in id_slices(batches):
            sets = [s.view(np.int64) for s in shingle_sets(texts, width)]
            columns = [pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shingles"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, shingles array<long>")


def table_entries(distinct: DataFrame) -> DataFrame:
    """``key``, ``doc_id`` and ``n_shingles`` of the table entries that may hold several documents.

    A half key that no other document has cannot be part of a shared key, so it is never paired.
    """
    halves = distinct.select("doc_id", "n_shingles", F.posexplode("halves").alias("at", "half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1").select("half")
    side = lambda right: F.collect_list(F.when((F.col("at") >= HALVES) == F.lit(right), F.col("half")))
    paired = (
        halves.join(shared, "half")
        .groupBy("doc_id", "n_shingles")
        .agg(side(False).alias("left"), side(True).alias("right"))
        .select("doc_id", "n_shingles", "right", F.explode("left").alias("one"))
        .select("doc_id", "n_shingles", "one", F.explode("right").alias("other"))
    )
    return paired.select(F.xxhash64("one", "other").alias("key"), "doc_id", "n_shingles")


def table_leaders(entries: DataFrame) -> DataFrame:
    """``key`` and ``lead``, the member that meets most others over all tables.

    Copies that were each changed elsewhere may be similar to their original only. It meets them
    all more often than they meet each other, so it leads wherever it occurs.
    """
    counts = entries.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = entries.join(counts, "key")
    met = shared.groupBy("doc_id").agg(F.sum("n").alias("n_met"))
    order = F.struct("n_met", -F.col("doc_id"))
    lead = F.max_by(F.struct("doc_id", "n_shingles"), order)
    return shared.join(met, "doc_id").groupBy("key").agg(lead.alias("lead"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar enough."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    counted = pairs.join(one, "a").join(other, "b").select(
        "a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("both")
    )
    return counted.filter(100 * F.col("common") >= percent * (F.col("both") - F.col("common"))).select("a", "b")


def links_between(one: list[dict], other: list[dict], percent: int) -> Iterator[tuple[int, int]]:
    """Linked documents of two blocks that are in different components."""
    sizes = np.array([len(r["shingles"]) for r in other])
    tokens = np.concatenate([r["shingles"] for r in other])
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], np.repeat(np.arange(len(other)), sizes)[order]
    components = np.array([r["component"] for r in other])
    for row in one:
        mine = np.array(row["shingles"])
        starts = np.searchsorted(tokens, mine)
        counts = np.searchsorted(tokens, mine, side="right") - starts
        steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        common = np.bincount(owners[np.repeat(starts, counts) + steps], minlength=len(other))
        linked = 100 * common >= percent * (sizes + len(mine) - common)
        for i in np.flatnonzero(linked & (components != row["component"])).tolist():
            yield row["doc_id"], other[i]["doc_id"]


def links_across(met: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that leaders did not show: between documents that met the same leader.

    Only documents outside the largest component of those that met are compared, with each other
    and with the rest. They go in blocks of ``BLOCK_SHINGLES``, of which only links come out.
    """
    placed = met.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
    counts = placed.groupBy("lead", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    largest = counts.groupBy("lead").agg(
        F.max_by("component", "n").alias("largest"),
        F.count("*").alias("n"),
        F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"),
    )
    placed = placed.join(largest.filter("n > 1"), "lead").join(sets, "doc_id")
    blocks = placed.groupBy(
        "lead",
        (F.col("component") == F.col("largest")).alias("inside"),
        F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("block"),
    ).agg(F.collect_list(F.struct("doc_id", "component", "shingles")).alias("rows"))
    pairs = blocks.filter("NOT inside").alias("x").join(
        blocks.alias("y"), F.expr("x.lead = y.lead AND (y.inside OR x.block <= y.block)")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other in zip(*batch.columns, strict=True):
                found = [*links_between(one.as_py(), other.as_py(), percent)]
                columns = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)]
                if found:
                    yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    return pairs.select(F.col("x.rows").alias("one"), F.col("y.rows").alias("other")).mapInArrow(run, "a long, b long")


def near_duplicates(spark: SparkSession, documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, and ``component_id``, the smallest id that links lead to."""
    send_small_batches(spark)
    sketched = stage(spark, sketches(documents, width), "sketches")
    key = ["n_shingles", "key_1", "key_2"]
    classes = sketched.filter("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("first"))
    classes = stage(spark, classes, "shingle_classes")
    distinct = sketched.join(classes.select(F.col("first").alias("doc_id")), "doc_id")
    entries = stage(spark, table_entries(distinct), "table_entries")
    leaders = table_leaders(entries)
    met = entries.join(leaders, "key").filter("doc_id != lead.doc_id")
    met = stage(spark, met.select("lead", "doc_id", "n_shingles").distinct(), "met_leaders")
    like = F.expr(f"100 * least(n_shingles, lead.n_shingles) >= {percent} * greatest(n_shingles, lead.n_shingles)")
    stars = met.filter(like).select(F.col("lead.doc_id").alias("a"), F.col("doc_id").alias("b"))
    candidates = documents.join(entries.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = stage(spark, full_sets(candidates, width), "full_sets")
    links = stage(spark, confirmed(stars, sets, percent), "document_links")
    components = stage(spark, connected_components(spark, links), "document_components")
    met = met.select("lead.doc_id", "doc_id", "n_shingles").toDF("lead", "doc_id", "n_shingles")
    links = links.unionAll(links_across(met, components, sets, percent))
    components = connected_components(spark, links).withColumnRenamed("id", "first")
    found = classes.join(components, "first", "left").select(
        *key, F.coalesce("component", "first").alias("component_id")
    )
    return sketched.join(found, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
