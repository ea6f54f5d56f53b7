"""Arrow batches read with little memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def lean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, with freed memory handed back to the system at once.

    Spark keeps its Python workers for later stages; Arrow's own pools would
    keep their largest batch with them.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield from batches
    finally:
        hand_back()


def hand_back() -> None:
    """Return the memory that this process has freed to the system."""
    pa.system_memory_pool().release_unused()


def short(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of a few rows, for work that needs much memory for each."""
    for batch in lean(batches):
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def gathered(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches joined into tables of about as many rows, never empty ones."""
    held: list[pa.RecordBatch] = []
    for batch in lean(batches):
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def texts(column: pa.Array) -> Iterator[str | None]:
    """The texts of a column one by one, never all as Python strings at once."""
    return (value.as_py() for value in column)
