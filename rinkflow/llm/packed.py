"""Shuffling many small numbers at a few bytes each.

A row per number costs Spark some thirty bytes of row format. Here a task
puts all its numbers for one destination into one row with a binary value
per column, and the group function of that destination reads them back as
NumPy arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa

from rinkflow.llm.worker_memory import return_freed_blocks

FLUSH_ITEMS = 1_000_000
MOST_ITEMS = 1 << 27


def pack(parts: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each distinct value of `parts`, holding its items in their order."""
    parts = parts.astype(np.uint16 if len(parts) == 0 or parts.max() < 1 << 16 else np.int32)
    order = np.argsort(parts, kind="stable")
    ordered = parts[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.empty(0, np.int64)
    bounds = np.r_[starts, len(ordered)].astype(np.int32)
    arrays = [pa.array(ordered[starts].astype(np.int32))]
    for values in columns.values():
        values = np.ascontiguousarray(values[order])
        size = values.itemsize * (values.shape[1] if values.ndim == 2 else 1)
        places = pa.py_buffer((bounds * size).astype(np.int32))
        arrays.append(pa.Array.from_buffers(pa.binary(), len(starts), [None, places, pa.py_buffer(values)]))
    return pa.RecordBatch.from_arrays(arrays, names=["part", *columns])


def packed_table(parts: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """`pack` for any number of items: a destination has several rows where one value would pass a gigabyte."""
    pieces = range(0, max(1, len(parts)), MOST_ITEMS)
    return pa.Table.from_batches([pack(parts[i:i + MOST_ITEMS], {name: values[i:i + MOST_ITEMS] for name, values in columns.items()})
                                  for i in pieces])


def gathered(pieces: Iterable[tuple[np.ndarray, dict[str, np.ndarray]]]) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """Join pieces of (destination, columns) until they hold about a million items."""
    held, items = [], 0
    for piece in pieces:
        held.append(piece)
        items += len(piece[0])
        if items >= FLUSH_ITEMS:
            joined, held, items, piece = _joined(held), [], 0, None
            yield joined
            del joined
    if items:
        yield _joined(held)


def packed_batches(pieces: Iterable[tuple[np.ndarray, dict[str, np.ndarray]]]) -> Iterator[pa.RecordBatch]:
    """Gather pieces of (destination, columns) into packed batches of about a million items."""
    return (pack(*piece) for piece in gathered(pieces))


def _joined(held: list) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    return np.concatenate([p for p, _ in held]), {name: np.concatenate([c[name] for _, c in held]) for name in held[0][1]}


def unpack(table: pa.Table, name: str, dtype: str, rows: Iterable[bool] | None = None) -> np.ndarray:
    """All items of a packed column, in the order of the rows; with `rows`, only of the rows it marks."""
    return_freed_blocks()
    values = table.column(name) if rows is None else compress(table.column(name), rows)
    held = [value.as_buffer() for value in values if value.is_valid]
    return np.frombuffer(b"".join(held), dtype)


def narrow(values: np.ndarray, width: int) -> np.ndarray:
    """The low `width` bytes of 64-bit values, for packing."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]


def widen(table: pa.Table, name: str, width: int) -> np.ndarray:
    """Undo `narrow` on a packed column."""
    low = unpack(table, name, "u1").reshape(-1, width)
    values = np.zeros((len(low), 8), np.uint8)
    values[:, :width] = low
    return values.reshape(-1).view("<u8")


def in_company(ordered: np.ndarray) -> np.ndarray:
    """Whether each item of a sorted array has an equal one beside it."""
    same = ordered[1:] == ordered[:-1]
    found = np.zeros(len(ordered), bool)
    found[1:] = same
    found[:-1] |= same
    return found


def groups(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of equal values in a sorted array."""
    if not len(ordered):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    return starts, np.diff(np.r_[starts, len(ordered)])
