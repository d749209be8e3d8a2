"""Vector compression against a plain search over every codebook entry."""

from __future__ import annotations

import math

import numpy as np

from lodgeflow.llm import code_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def plain_codes(vectors: dict[int, list[float]]) -> tuple[dict[int, tuple[bytes, int]], list[np.ndarray]]:
    numbers = np.array([[math.floor(1024 * x) for x in vectors[i]] for i in sorted(vectors)])
    parts, books, codes = np.split(numbers, 4, axis=1), [], []
    for part in parts:
        book = part[:256].copy()
        for step in range(5):
            squares = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = squares.argmin(axis=1)
            if step < 4:
                for entry in set(nearest.tolist()):
                    own = part[nearest == entry]
                    book[entry] = own.sum(axis=0) // len(own)
        books.append(book)
        codes.append((nearest, squares.min(axis=1)))
    joined = {
        i: (bytes(int(c[n]) for c, _ in codes), int(sum(e[n] for _, e in codes))) for n, i in enumerate(sorted(vectors))
    }
    return joined, books


def test_equals_a_plain_search(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 8))
    vectors = {i: (centres[i % 40] + rng.normal(size=8) / 9).astype(np.float32).tolist() for i in range(700)}
    vectors |= {i: [0.5] * 8 for i in range(700, 900)}  # many equal vectors, and equal codebook entries
    vectors |= {3: [0.0] * 8, 5: [0.0] * 8}
    rows = [(i, v, i % 3 or None, "x", "y") for i, v in vectors.items()]
    odd = [(-1, None, 1, "", ""), (-2, [math.nan] + [0.0] * 7, 1, "", ""), (-3, [math.inf] + [0.0] * 7, 1, "", "")]
    odd += [(-4, [None] + [0.0] * 7, None, "", "")]
    coded, books = code_vectors.compress(spark, spark.createDataFrame(rows + odd, SCHEMA).repartition(5))
    found = code_vectors.error_by_label(coded).collect()
    expected, plain_books = plain_codes(vectors)
    assert all((a == b).all() for a, b in zip(books, plain_books, strict=True))
    assert {r.vec_id: (bytes(r.code), r.error) for r in found} == expected and len(found) == len(expected)
    for label in (None, 1, 2):
        total = sum(error for i, (_, error) in expected.items() if (i % 3 or None) == label)
        assert {r.label_error for r in found if r.label == label} == {total}
    restored = code_vectors.decompress(expected[7][0], books)
    assert np.abs(restored - vectors[7]).max() < 1


def test_few_short_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0, 4.0, 5.0], None, "", ""), (1, [1.0], None, "", ""), (2, [], 1, "", "")]
    coded, books = code_vectors.compress(spark, spark.createDataFrame(rows, SCHEMA))
    assert [r.error for r in coded.collect()] == [0, 0, 0] and books[0].shape == (3, 2)
    coded, _ = code_vectors.compress(spark, spark.createDataFrame([], SCHEMA))
    assert code_vectors.error_by_label(coded).count() == 0
