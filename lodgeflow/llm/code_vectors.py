"""Vectors compressed to one byte per part, with codebooks refined by k-means and searched by Orchard's method.

A vector's components become whole numbers, ``floor(SCALE * x)``, and are cut into ``PARTS`` parts. Each
part position has a codebook of up to ``ENTRIES`` entries; a part's code is the index of its nearest entry
(the lower one of equals). All arithmetic is in whole numbers, so results don't depend on how the table is
partitioned.

The nearest entry is found by Orchard's search. Every entry has a list of the others, nearest first. The
search walks the list of the best entry so far and goes over to the list of a better one as soon as it
meets it. Entries seen once are not measured again. It ends where the list reaches entries more than twice
as far away as the vector: by the triangle inequality, none beyond can be nearer.

Each round runs as one pass over the table. Tasks add up their own parts per entry, so a group of equal
vectors of any size arrives as one row, and the driver only ever holds the codebooks.

Vectors that are null, or hold null or non-finite components, get no code. Shorter vectors are filled up
with zeros to the length of the longest, and that to a multiple of ``PARTS``. Components beyond
``LARGEST`` count as that. With fewer vectors than entries the codebooks are smaller; an empty table gives
no rows. Repeated rows and ids are coded each time. Only ``vec_id``, ``embedding`` and ``label`` are read, so
other columns never clash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.session import stage

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Squared distances of parts of a thousand components stay within 64 bits.
LARGEST = 2.0**15
#: Vectors searched together, and neighbours that each looks at in one step.
TOGETHER = 4096
STEP = 16
#: Tasks that a label's vectors are spread over.
SALTS = 32


def neighbour_lists(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every entry all entries, nearest first, and their squared distances."""
    squares = np.stack([((entries - entry) ** 2).sum(axis=1) for entry in entries])
    order = np.argsort(squares, axis=1, kind="stable")
    return order, np.take_along_axis(squares, order, axis=1)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry and its squared distance, by Orchard's search."""
    lists, squares = neighbour_lists(entries)
    found = np.zeros(len(parts), np.int64)
    least = np.zeros(len(parts), np.int64)
    for first in range(0, len(parts), TOGETHER):
        some = parts[first : first + TOGETHER]
        best = np.zeros(len(some), np.int64)
        distance = ((some - entries[0]) ** 2).sum(axis=1)
        seen = np.zeros((len(some), len(entries)), bool)
        seen[:, 0] = True
        place = np.zeros(len(some), np.int64)  # where in the best entry's list each part stands
        active = np.arange(len(some))
        while len(active):
            at = place[active, None] + np.arange(STEP)
            inside = at < len(entries)
            at = np.minimum(at, len(entries) - 1)
            centre = best[active, None]
            near = inside & (squares[centre, at] <= 4 * distance[active, None])
            candidates = lists[centre, at]
            rows, columns = np.nonzero(near & ~seen[active[:, None], candidates])
            who, entry = active[rows], candidates[rows, columns]
            seen[who, entry] = True
            measured = ((some[who] - entries[entry]) ** 2).sum(axis=1)
            order = np.lexsort((entry, measured, who))
            who, entry, measured = who[order], entry[order], measured[order]
            one = np.flatnonzero(np.diff(who, prepend=-1))  # the best new one of each part
            who, entry, measured = who[one], entry[one], measured[one]
            better = (measured < distance[who]) | ((measured == distance[who]) & (entry < best[who]))
            place[active] += STEP
            moved = who[better]
            best[moved], distance[moved], place[moved] = entry[better], measured[better], 0
            done = ~near[:, -1]
            done[np.searchsorted(active, moved)] = False
            active = active[~done]
        found[first : first + TOGETHER] = best
        least[first : first + TOGETHER] = distance
    return found, least


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """The table's usable vectors, as whole numbers of equal length."""
    usable = F.expr("embedding IS NOT NULL AND forall(embedding, x -> NOT isnan(x) AND abs(x) < double('infinity'))")
    kept = vectors.select("vec_id", "label", "embedding").filter(F.coalesce(usable, F.lit(False)))
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    length = max(1, -(-longest // PARTS)) * PARTS
    clipped = F.transform("embedding", lambda x: F.greatest(F.least(x.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST)))
    floors = F.transform(clipped, lambda x: F.floor(x * SCALE).cast("int"))
    filled = F.concat(floors, F.array_repeat(F.lit(0), F.lit(length) - F.size("embedding")))
    return kept.withColumn("embedding", filled)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def refined(vectors: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with each entry moved to the mean of its parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros_like(book) for book in codebooks]
        counts = [np.zeros(len(book), np.int64) for book in codebooks]
        for batch in batches:
            for i, part in enumerate(np.split(matrix(batch.column(0)), PARTS, axis=1)):
                codes, _ = nearest_entries(part, codebooks[i])
                np.add.at(sums[i], codes, part)
                np.add.at(counts[i], codes, 1)
        for i in range(PARTS):
            used = np.flatnonzero(counts[i])
            columns = [np.full(len(used), i), used, counts[i][used]]
            lists = pa.array([*sums[i][used]], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), lists], ["part", "entry", "count", "sums"])

    length = codebooks[0].shape[1]
    summed = vectors.mapInArrow(run, "part long, entry long, count long, sums array<long>")
    totals = [F.sum(F.col("sums")[i]).alias(f"sum_{i}") for i in range(length)]
    books = [book.copy() for book in codebooks]
    for part, entry, count, *sums in summed.groupBy("part", "entry").agg(F.sum("count"), *totals).collect():
        books[part][entry] = [total // count for total in sums]
    return books


def compress(spark: SparkSession, vectors: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """The codes of every usable vector, and the codebooks.

    A row has ``vec_id``, ``label``, ``code`` (one byte per part) and ``error``, the squared distance in whole
    numbers between the vector and what its code stands for. The codebooks start as the vectors of the least ids.
    """
    numbers = stage(spark, whole_numbers(vectors), "vector_numbers")
    kind = numbers.schema["vec_id"].dataType.simpleString(), numbers.schema["label"].dataType.simpleString()
    first = numbers.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(ENTRIES).collect()
    start = np.array([row.embedding for row in first], np.int64) if first else np.zeros((0, PARTS), np.int64)
    books = np.split(start, PARTS, axis=1)
    only_vectors = numbers.select("embedding")
    for _ in range(ROUNDS if first else 0):
        books = refined(only_vectors, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.split(matrix(batch.column("embedding")), PARTS, axis=1)
            found = [nearest_entries(part, book) for part, book in zip(parts, books, strict=True)]
            codes = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8)
            columns = [pa.array(map(bytes, codes), pa.binary()), pa.array(sum(errors for _, errors in found))]
            columns = [batch.column("vec_id"), batch.column("label"), *columns]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return numbers.mapInArrow(run, f"vec_id {kind[0]}, label {kind[1]}, code binary, error long"), books


def error_by_label(coded: DataFrame) -> DataFrame:
    """Adds ``label_error``, the sum of ``error`` over all vectors of equal label; nulls are equal.

    Sums are joined back in ``SALTS`` copies, so a label that most vectors share is spread over as many tasks.
    """
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    sums = sums.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = coded.withColumn("salt", F.pmod(F.xxhash64("vec_id", "code"), F.lit(SALTS)))
    same = F.col("label").eqNullSafe(F.col("of")) & (F.col("salt") == F.col("copy"))
    return salted.join(sums, same).select(*coded.columns, "label_error")


def decompress(code: bytes, codebooks: list[np.ndarray]) -> np.ndarray:
    """The vector that a code stands for, within ``error`` of the original."""
    return np.concatenate([book[entry] for book, entry in zip(codebooks, code, strict=True)]) / SCALE
