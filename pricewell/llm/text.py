"""Shared text helpers for tasks that read Arrow batches.

Texts are handled as UTF-8 bytes, many documents at a time, so that word
boundaries and word hashes come from a few numpy passes over one buffer.
The package is pickled by value, so workers need its dependencies only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

import pricewell

cloudpickle.register_pickle_by_value(pricewell)

BLOCK_BYTES = 4_000_000
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece hold at most ``limit`` bytes, or are a single text.

    ``column`` holds the texts, or their sizes as integers.
    """
    for batch in batches:
        sizes = batch.column(column)
        sizes = sizes if pa.types.is_integer(sizes.type) else pc.binary_length(sizes)
        sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, upto - at)
            at = upto


def utf8(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes, null as an empty text."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def byte_table(is_word: Iterable[int]) -> np.ndarray:
    """For each byte, whether it belongs to a word."""
    table = np.zeros(256, bool)
    table[list(is_word)] = True
    return table


#: Words of letters, digits and all non-ASCII characters.
ALNUM = byte_table([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Words of everything but ASCII white space.
SOLID = byte_table(set(range(256)) - {0x20, *range(0x09, 0x0E)})


class Words:
    """The words of many texts: owning text, byte range inside it, and a 64-bit hash that ignores ASCII case."""

    def __init__(self, texts: list[bytes], is_word: np.ndarray = ALNUM):
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        inside = np.zeros(len(data) + 1, np.int8)
        inside[1:] = is_word[data]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        self.doc = np.searchsorted(offsets, starts, side="right") - 1
        self.start, self.end = starts - offsets[self.doc], ends - offsets[self.doc]
        self.first = np.searchsorted(self.doc, np.arange(len(texts) + 1))
        self.hash = _hashes(data, starts, ends)

    def __len__(self) -> int:
        return len(self.doc)

    @property
    def position(self) -> np.ndarray:
        """Number of each word inside its text, from 0."""
        return np.arange(len(self.doc)) - self.first[self.doc]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each byte range from one running sum over the buffer."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[0x41:0x5B] = values[0x61:0x7B]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])
