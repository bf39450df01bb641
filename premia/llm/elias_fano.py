"""Elias-Fano codes: ascending whole numbers in near-minimal space, with random access.

Of each number the low bits are stored as they are. The high bits become one long bit vector
in which the i-th set bit stands at (high part + i). A sparse list of the positions of every
64th set bit lets one number be found without reading the others.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

_EVERY = 64
_HEAD = struct.Struct("<qqB7xqqq")  # numbers, least, low bits, bytes of each part
_ONES = np.array([bin(b).count("1") for b in range(256)], dtype=np.uint8)


@dataclass
class EliasFano:
    """``size`` ascending numbers, the first being ``least``."""

    size: int
    least: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    marks: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, dtype=np.int64)
        if not len(values):
            none = np.zeros(0, dtype=np.uint8)
            return cls(0, 0, 0, none, none, np.zeros(0, dtype=np.uint64))
        least = int(values[0])
        rest = (values - least).astype(np.uint64)
        low_bits = max(0, (int(rest[-1]) // len(rest)).bit_length() - 1)
        bits = (rest[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        ones = (rest >> np.uint64(low_bits)) + np.arange(len(rest), dtype=np.uint64)
        high = np.zeros(int(ones[-1]) + 1, dtype=bool)
        high[ones] = True
        return cls(len(rest), least, low_bits, np.packbits(bits.astype(bool).reshape(-1), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::_EVERY].astype(np.uint64))

    def values(self) -> np.ndarray:
        """All numbers."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        out = (ones - np.arange(self.size)) << self.low_bits
        if self.low_bits:
            bits = np.unpackbits(self.low, count=self.size * self.low_bits, bitorder="little")
            out |= bits.reshape(self.size, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))
        return out + self.least

    def __getitem__(self, i: int) -> int:
        """The i-th number, from a few bytes near the closest mark."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        mark = int(self.marks[i // _EVERY])
        byte, left = mark >> 3, i % _EVERY + int(_ONES[self.high[mark >> 3] & ((1 << (mark & 7)) - 1)])
        while left >= (here := int(_ONES[self.high[byte]])):
            left -= here
            byte += 1
        bit = [k for k in range(8) if self.high[byte] >> k & 1][left]
        value = (byte * 8 + bit - i) << self.low_bits
        first, last = i * self.low_bits, (i + 1) * self.low_bits
        span = int.from_bytes(self.low[first >> 3 : (last + 7) >> 3].tobytes(), "little")
        return self.least + (value | span >> (first & 7) & ((1 << self.low_bits) - 1))

    def to_bytes(self) -> bytes:
        head = _HEAD.pack(self.size, self.least, self.low_bits, len(self.low), len(self.high), len(self.marks) * 8)
        return head + self.low.tobytes() + self.high.tobytes() + self.marks.astype("<u8").tobytes()

    @classmethod
    def from_bytes(cls, raw: bytes) -> "EliasFano":
        size, least, low_bits, *parts = _HEAD.unpack_from(raw)
        low, high, marks = np.split(np.frombuffer(raw, np.uint8, sum(parts), _HEAD.size), np.cumsum(parts)[:2])
        return cls(size, least, low_bits, low, high, np.frombuffer(marks.tobytes(), "<u8"))
