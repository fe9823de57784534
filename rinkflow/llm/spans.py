"""Words, lines and word windows of Arrow text batches, found with NumPy.

A batch is cut into chunks of about a megabyte, or one text where that is
longer, so working memory does not follow the batch. Words are runs of bytes
other than space, tab, line feed, vertical tab, form feed and carriage return.
A null text counts as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from rinkflow.llm.worker_memory import return_freed_blocks

CHUNK_BYTES = 1 << 20
LONG_SPAN = 1 << 16

_MASKS = np.array([(1 << (8 * i)) - 1 for i in range(9)], dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_ROLL = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


@dataclass
class Chunk:
    """Consecutive texts of a batch: `data` holds their bytes and eight spare ones."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    return_freed_blocks()
    if isinstance(texts, pa.ChunkedArray):
        first = 0
        for part in texts.chunks:
            for chunk in chunks(part, limit):
                chunk.first += first
                yield chunk
            first += len(part)
        return
    if not len(texts):
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    _, places, values = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        own = np.zeros(offsets[end] - offsets[row] + 8, np.uint8)
        own[:-8] = data[offsets[row]:offsets[end]]
        yield Chunk(row, offsets[row:end + 1] - offsets[row], own)
        row = end


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data - np.uint8(9)) < 5)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, none of which crosses an offset."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of the words, and where each text's words begin among them."""
    starts, ends = runs(~is_space(chunk.data[:-8]), chunk.offsets)
    return starts, ends, np.searchsorted(starts, chunk.offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the result."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, equal for equal bytes in any chunk."""
    eights = np.ndarray((len(data) - 7,), np.dtype("<u8"), buffer=data, strides=(1,))
    left = ends - starts
    hashes = left.astype(np.uint64) * _STEP
    long = np.flatnonzero(left > LONG_SPAN)
    live, at, left = None, starts.copy(), left.copy()
    left[long] = 0
    while True:
        state = hashes if live is None else hashes[live]
        state = (state ^ (eights[at] & _MASKS[np.minimum(left, 8)])) * _MIX_1
        state ^= state >> np.uint64(29)
        if live is None:
            hashes = state
        else:
            hashes[live] = state
        more = np.flatnonzero(left > 8)
        if not len(more):
            break
        live = more if live is None else live[more]
        at, left = at[more] + 8, left[more] - 8
    for i in long:
        digest = hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest()
        hashes[i] = np.frombuffer(digest, np.uint64)[0]
    return mix(hashes)


@lru_cache(maxsize=8)
def _powers(base: int, length: int) -> np.ndarray:
    table = np.full(length, base, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


def rolling_hashes(values: np.ndarray, width: int, family: int = 0) -> np.ndarray:
    """Rabin-Karp hashes of every `width` consecutive values, by prefix sums modulo 2**64.

    Two families give independent hashes of the same windows.
    """
    if len(values) < width:
        return np.empty(0, np.uint64)
    size = 1 << max(12, int(len(values)).bit_length())
    up = _powers(_ROLL[family], size)
    down = _powers(pow(_ROLL[family], -1, 1 << 64), size)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[:len(values) - width + 1])


def spark_hashes(ids: np.ndarray) -> np.ndarray:
    """What Spark's xxhash64 gives for 64-bit integers, so that tasks and the query plan deal rows out alike."""
    # the five primes of xxHash64
    primes = [np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63,
                                     0x27D4EB2F165667C5)]
    seed, length = np.uint64(42), np.uint64(8)

    def turned(values: np.ndarray, bits: int) -> np.ndarray:
        return (values << np.uint64(bits)) | (values >> np.uint64(64 - bits))

    state = turned(ids.astype(np.int64).view(np.uint64) * primes[1], 31) * primes[0]
    state = turned(state ^ (seed + length + primes[4]), 27) * primes[0] + primes[3]
    state = (state ^ (state >> np.uint64(33))) * primes[1]
    state = (state ^ (state >> np.uint64(29))) * primes[2]
    return (state ^ (state >> np.uint64(32))).view(np.int64)


def windows_inside(word_offsets: np.ndarray, width: int) -> np.ndarray:
    """Indices of the words that start a window of `width` words within one text."""
    last = np.repeat(word_offsets[1:], np.diff(word_offsets))
    places = np.arange(word_offsets[0], word_offsets[-1])
    return places[places + width <= last]


def owners(offsets: np.ndarray) -> np.ndarray:
    """For items grouped by offsets, the index of each item's group."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
