"""Vectorised scanning of Arrow text columns.

Texts of a batch are viewed as one flat UTF-8 byte array with document
offsets, so words, lines and n-grams of thousands of documents are found and
hashed by a few numpy operations instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are scanned in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 20

_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_RANDOM_BYTES = np.random.Generator(np.random.PCG64(20240501)).integers(
    1, 1 << 63, size=256, dtype=np.uint64
)
_LOWER = np.arange(256)
_LOWER[ord("A"): ord("Z") + 1] += 32
_RANDOM_BYTES_LOWER = _RANDOM_BYTES[_LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, _BASE_INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse (modulo 2**64)."""
    size = 2 * SLICE_BYTES
    while size < n:
        size *= 2
    up, down = _powers(size)
    return up[:n], down[:n]


@dataclass
class Texts:
    """Documents as flat bytes; document i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Number of set byte flags per document."""
        total = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.offsets])

    def prefix_hash(self, lower: bool = False) -> np.ndarray:
        """Running polynomial hash from which any span is hashed in constant time."""
        table = _RANDOM_BYTES_LOWER if lower else _RANDOM_BYTES
        out = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(table[self.data] * powers(len(self.data))[0], out=out[1:])
        return out

    def words(self, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word starts and ends (byte positions) and each document's offset among the words.

        ``between`` flags the byte values that separate words.
        """
        inside = ~between[self.data]
        before = np.zeros_like(inside)
        before[1:] = inside[:-1]
        inner = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        before[inner] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.zeros_like(inside)
        after[:-1] = inside[1:]
        after[inner - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Line starts and ends (without the line feed) and offsets among the lines."""
        feeds = np.flatnonzero(self.data == 10)
        starts = np.concatenate([self.offsets[:-1], feeds + 1])
        ends = np.concatenate([feeds, self.offsets[1:]])
        owner = np.concatenate(
            [np.arange(len(self)), np.searchsorted(self.offsets, feeds, side="right") - 1]
        )
        order = np.lexsort((starts, owner))
        end_owner = np.concatenate([owner[len(self):], np.arange(len(self))])
        ends = ends[np.lexsort((ends, end_owner))]
        return starts[order], ends, np.searchsorted(owner[order], np.arange(len(self) + 1))


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Position-independent 64-bit hash of each byte span."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts])


def window_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive hashes (one per run start)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out = out * np.uint64(_BASE) + hashes[k: k + n]
    return mix(out)


def owners(offsets: np.ndarray) -> np.ndarray:
    """The document index of every item, given each document's offset among the items."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def texts_of(column: pa.Array) -> Texts:
    """View a string or binary column as flat bytes; nulls count as empty texts."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, where, data = column.buffers()
    if len(column) == 0 or where is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(flat[offsets[0]: offsets[-1]], offsets - offsets[0])


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into slices of about ``max_bytes`` of text, whole documents only."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        texts = texts_of(batch.column(column))
        start = 0
        while start < batch.num_rows:
            limit = texts.offsets[start] + max_bytes
            stop = max(start + 1, int(np.searchsorted(texts.offsets, limit, side="right")) - 1)
            part = texts.offsets[start: stop + 1]
            yield batch.slice(start, stop - start), Texts(
                texts.data[part[0]: part[-1]], part - part[0]
            )
            start = stop
