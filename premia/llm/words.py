"""Vectorised word splitting and hashing over Arrow text columns.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. All functions work on the UTF-8 bytes of whole texts inside Python workers,
in slices of bounded size, so that a batch of very long texts needs little memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1

WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_POWERS = np.cumprod(np.full(_BLOCK, _BASE, dtype=np.uint64))
_INVERSE = pow(_BASE, -1, 1 << 64)


def _power(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base ** exponents`` modulo 2**64."""
    out = np.ones(len(exponents), dtype=np.uint64)
    left, square = exponents.astype(np.uint64), base
    while len(left) and left.any():
        out = np.where(left & np.uint64(1), out * np.uint64(square), out)
        left >>= np.uint64(1)
        square = square * square % (1 << 64)
    return out


_LOW = _power(_INVERSE, np.arange(1 << 12))


@dataclass
class Words:
    """The words of consecutive texts: byte spans in ``data``, and where each text begins."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray

    def __len__(self) -> int:
        return len(self.text_starts) - 1

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes; with ``lower``, A-Z count as a-z."""
        values = _LOWER_VALUES if lower else _BYTE_VALUES
        at_start = np.empty(len(self.starts), dtype=np.uint64)
        at_end = np.empty(len(self.ends), dtype=np.uint64)
        total, shift = 0, 1
        for low in range(0, len(self.data), _BLOCK):
            block = self.data[low : low + _BLOCK]
            sums = np.zeros(len(block) + 1, dtype=np.uint64)
            np.cumsum(values[block] * _POWERS[: len(block)] * np.uint64(shift), out=sums[1:])
            sums += np.uint64(total)
            a, b = np.searchsorted(self.starts, (low, low + len(block)))
            at_start[a:b] = sums[self.starts[a:b] - low]
            a, b = np.searchsorted(self.ends, (low + 1, low + len(block) + 1))
            at_end[a:b] = sums[self.ends[a:b] - low]
            total = int(sums[-1])
            shift = shift * int(_POWERS[-1]) % (1 << 64)
        high = _power(pow(_INVERSE, 1 << 12, 1 << 64), np.arange((len(self.data) >> 12) + 1))
        spread = (at_end - at_start) * high[self.starts >> 12] * _LOW[self.starts & 4095]
        return mix(spread + (self.ends - self.starts).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and each text's start; NULL counts as empty."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer and buffer.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, between: np.ndarray = WHITE) -> Words:
    """Find every word of each text; NULL has none. ``between`` marks the bytes that part words."""
    data, starts = text_bytes(texts)
    ink = np.zeros(len(data) + 2, dtype=bool)
    ink[1:-1] = ~between[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[starts] = True
    begins = np.flatnonzero(ink[1:] & (~ink[:-1] | edge))
    ends = np.flatnonzero(ink[:-1] & (~ink[1:] | edge))
    return Words(data, starts, begins, ends, np.searchsorted(begins, starts))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``SLICE_BYTES`` of text, one row at least."""
    if not batch.num_rows:
        return
    _, starts = text_bytes(batch.column(column))
    low = 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + SLICE_BYTES, side="right")) - 1)
        yield batch.slice(low, high - low)
        low = high


def text_sums(flags: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """How many flags are set in each text, for one flag per byte."""
    if not len(flags):
        return np.zeros(len(text_starts) - 1, dtype=np.int64)
    sums = np.add.reduceat(flags, np.minimum(text_starts[:-1], len(flags) - 1), dtype=np.int64)
    return np.where(text_starts[1:] > text_starts[:-1], sums, 0)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; fewer words have no run."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k : k + count]
    return mix(out)
