"""Hashes of words and word sequences, for whole batches of texts at once.

Words are runs of bytes other than space and the controls 9 to 13, with A-Z lower-cased. Hashes
have 64 bits, so different words of a corpus are told apart for all practical purposes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from lodgeflow.llm.batches import slices

#: Bytes hashed at a time; bounds a task's memory to some ten times as much in 64-bit numbers.
SLICE_BYTES = 500_000

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint64) + np.uint64(1)
IS_SPACE = (BYTES == 32) | ((BYTES >= 9) & (BYTES <= 13))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2 ** 64."""
    rising = np.full(size, BASE)
    falling = np.full(size, BASE_INVERSE)
    rising[0] = falling[0] = 1
    return np.cumprod(rising), np.cumprod(falling)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' words in order, and where each text's words start (and the end)."""
    joined = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    stops = np.cumsum([len(t) + 1 for t in texts]) if texts else np.zeros(0, int)
    space = IS_SPACE[joined]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    size = max(SLICE_BYTES, 1 << int(len(joined)).bit_length())
    rising, falling = powers(size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LOWER[joined] * rising[: len(joined)])])
    hashes = mix((sums[ends] - sums[starts]) * falling[starts])
    return hashes, np.concatenate([[0], np.searchsorted(starts, stops)])


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words, in order."""
    n = max(len(words) - length + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * BASE + words[i : i + n]
    return mix(total)


def id_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Ids and texts, some megabytes at a time."""
    for batch in batches:
        rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
        pairs = ((i, t or b"") for i, t in rows)
        for part in slices(pairs, SLICE_BYTES, lambda row: len(row[1]) + 1):
            yield [i for i, _ in part], [t for _, t in part]
