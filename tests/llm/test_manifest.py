"""The manifest against a plain tree over a few made-up documents."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lodgeflow.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def plain_hash(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def plain_leaf(row) -> str:
    texts = [None if row[c] is None else str(row[c]) for c in manifest.FIELDS]
    return plain_hash(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of every leaf from the bottom up."""
    above = [[] for _ in leaves]
    level, of = leaves, [*range(len(leaves))]
    while len(level) > 1:
        for leaf, node in enumerate(of):
            first = node - node % 3
            above[leaf] += [level[i] for i in range(first, min(first + 3, len(level))) if i != node]
        level = [plain_hash(*level[i : i + 3]) for i in range(0, len(level), 3)]
        of = [node // 3 for node in of]
    return level[0], above


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "SPAN", 3**levels)
    manifest.stored_heights.cache_clear()
    sizes = {None: 5, "": 1, "a": 28, "b": 9, "é": 3, "c": 2}
    rows = []
    for source, size in sizes.items():
        for i in range(size):
            rows.append((7 * len(rows) % 101, None if i == 1 else f"t{i}\n{'é' * i}", None, source, i or None))
    changed = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    documents = spark.createDataFrame(rows, SCHEMA)
    found = manifest.build_manifest(spark, documents.withColumn("tree", F.lit("x")), changed).proofs().collect()
    manifest.stored_heights.cache_clear()

    groups = {}
    for row in sorted(documents.collect(), key=lambda r: ((r.source or "").encode(), r.source is not None, r.doc_id)):
        groups.setdefault(row.source, []).append(row)
    trees = {source: plain_tree([plain_leaf(r) for r in group]) for source, group in groups.items()}
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    root, tops = plain_tree([trees[s][0] for s in order])
    expected = {}
    for source, group in groups.items():
        for row, own in zip(group, trees[source][1], strict=True):
            proof = plain_hash(*own, *tops[order.index(source)])
            whole = row.doc_id % 2 == 1 or "\n" not in (row.text or "")
            expected[row.doc_id] = (plain_leaf(row), trees[source][0], root, proof, whole)
    assert len(found) == len(rows)
    for r in found:
        digests = [bytes(r[c]).hex() for c in ("leaf", "subroot", "root", "proof")]
        assert (*digests, r.folded == r.root) == expected[r.doc_id]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(1, "x", "en", "s", 1)] * 4 + [(None, None, None, None, None)] * 2
    documents = spark.createDataFrame(rows, SCHEMA)
    found = manifest.build_manifest(spark, documents).proofs().collect()
    assert len(found) == 6 and all(r.folded == r.root for r in found)
    empty = manifest.build_manifest(spark, documents.limit(0))
    assert empty.root() is None and empty.proofs().count() == 0


def test_every_node_has_its_own_place():
    for height in range(1, 7):
        placed = sorted(p for depth in range(height) for p in manifest.places(height, depth).tolist())
        assert placed == [*range(manifest.nodes_of(height))]
    assert manifest.places(4, 2)[:4].tolist() == [4, 8, 12, 16]  # the lower half's roots, four nodes apart
