"""Splitting iterators into parts of bounded size, for work inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import pyarrow as pa

Item = TypeVar("Item")


def slices(items: Iterable[Item], most: int, size: Callable[[Item], int] = len) -> Iterator[list[Item]]:
    """Successive lists of items whose sizes together just reach ``most``."""
    part, total = [], 0
    for item in items:
        part.append(item)
        total += size(item)
        if total >= most:
            yield part
            part, total = [], 0
    if part:
        yield part


def record_batches(
    rows: Iterable[dict[str, Any]], schema: pa.Schema, size: Callable[[dict[str, Any]], int], most: int = 1 << 24
) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``most`` bytes."""
    for part in slices(rows, most, size):
        yield pa.RecordBatch.from_pylist(part, schema)
