"""Cutting texts into the pieces that byte-level BPE merges within.

The cut points follow the usual byte-level pattern: contractions, then runs of letters, digits
or other signs with at most one space before them, then white space. A deterministic
transducer over character classes marks them. Texts of a batch are one long symbol sequence,
cut into equally long chunks. Every chunk is first read from all states at once, which gives
its state map; a parallel prefix scan composes the maps, so that each chunk's entry state is
known; a second pass then marks the cuts of all chunks side by side.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa

from premia.llm.words import Words, text_bytes

CHUNK = 256
MOST_PIECES = 1_000_000

LETTER, DIGIT, SIGN, SHORT, LONG, JOINING, LAST_SPACE, SPACE = range(8)
FRESH, IN_LETTERS, IN_DIGITS, IN_SIGNS, AFTER_JOINING, IN_SPACE, ONE_MORE, TWO_MORE = range(8)
_FIRST = 8  # added to the symbol of a text's first character

# Unicode's White_Space characters.
_SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece begins at this character."""
    if symbol >= _FIRST:
        return _step(FRESH, symbol - _FIRST)[0], True
    if state in (ONE_MORE, TWO_MORE):
        return (FRESH if state == ONE_MORE else ONE_MORE), False
    if symbol in (SHORT, LONG):
        if state not in (IN_SIGNS, AFTER_JOINING):
            return (ONE_MORE if symbol == SHORT else TWO_MORE), True
        symbol = SIGN
    if symbol in (LETTER, DIGIT, SIGN):
        within = {LETTER: IN_LETTERS, DIGIT: IN_DIGITS, SIGN: IN_SIGNS}[symbol]
        return within, state not in (within, AFTER_JOINING)
    if symbol == SPACE:
        return IN_SPACE, state != IN_SPACE
    return (AFTER_JOINING if symbol == JOINING else FRESH), True


_TABLE = [_step(state, symbol) for state in range(8) for symbol in range(16)]
_NEXT = np.array([x[0] for x in _TABLE], dtype=np.uint8)
_CUT = np.array([x[1] for x in _TABLE], dtype=bool)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """LETTER, DIGIT, SIGN or SPACE for every code point."""
    kinds = {"L": LETTER, "N": DIGIT}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)), np.uint8, 0x110000)
    out[_SPACES] = SPACE
    return out


def _symbols(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each character's symbol, with what the pattern looks ahead for."""
    kinds = _classes()[points]
    after = np.append(points[1:], 0)
    last = np.append(first[1:], True)  # of its text
    inner = ~last & (np.append(kinds[1:], SPACE) != SPACE)
    joins = (kinds == SPACE) & inner
    kinds[joins] = np.where(points[joins] == 32, JOINING, LAST_SPACE)
    quotes = np.flatnonzero((points == 39) & ~last)
    one = np.isin(after[quotes], [ord(c) for c in "stmd"])
    kinds[quotes[one]] = SHORT
    rest = quotes[~one]
    rest = rest[~last[np.minimum(rest + 1, len(last) - 1)]]
    pairs = after[rest].astype(np.int64) << 21 | after[np.minimum(rest + 1, len(after) - 1)]
    kinds[rest[np.isin(pairs, [ord(a) << 21 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    return kinds + np.uint8(_FIRST) * first


def _cuts(symbols: np.ndarray) -> np.ndarray:
    """Where pieces begin, by chunk state maps and a prefix scan over them."""
    chunks = -(-len(symbols) // CHUNK)
    padded = np.zeros(chunks * CHUNK, dtype=np.uint8)
    padded[: len(symbols)] = symbols
    columns = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T)  # row t: character t of every chunk

    maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], chunks, axis=1)
    for row in columns:
        maps = _NEXT[(maps << 4) | row]
    reach = 1
    while reach < chunks:
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach], axis=0)
        reach *= 2
    states = np.concatenate((np.zeros(1, dtype=np.uint8), maps[FRESH, :-1]))
    cuts = np.empty((CHUNK, chunks), dtype=bool)
    for t, row in enumerate(columns):
        at = (states << 4) | row
        cuts[t] = _CUT[at]
        states = _NEXT[at]
    return np.flatnonzero(cuts.T.reshape(-1)[: len(symbols)])


def split_pieces(texts: pa.Array, special: tuple[str, ...] = ()) -> Words:
    """The pieces of every text, in order; each occurrence of a ``special`` string is one piece.

    NULL and empty texts have none.
    """
    data, text_starts = text_bytes(texts)
    edges, inside = text_starts, None
    if special and len(data):
        raw = data.tobytes()
        if any(s.encode() in raw for s in special):
            found = [m.span() for m in re.finditer(b"|".join(re.escape(s.encode()) for s in special), raw)]
            spans = np.array(found, dtype=np.int64)
            own = np.searchsorted(text_starts, spans, side="right")
            spans = spans[np.searchsorted(text_starts, spans[:, 1], side="left") == own[:, 0]]  # not across texts
            edges = np.union1d(text_starts, spans)
            inside = spans
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(data, text_starts, none, none, np.zeros(len(text_starts), dtype=np.int64))
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.zeros(len(chars), dtype=bool)
    first[np.searchsorted(chars, edges[edges < len(data)])] = True
    begins = chars[_cuts(_symbols(points, first))]
    if inside is not None:
        at = np.searchsorted(inside[:, 0], begins, side="left") - 1  # the last span that begins before
        begins = begins[(at < 0) | (begins >= inside[np.maximum(at, 0), 1])]
    ends = np.append(begins[1:], len(data))
    return Words(data, text_starts, begins, ends, np.searchsorted(begins, text_starts))


class PieceTable:
    """A value for each piece met so far, looked up by hash for whole arrays at a time."""

    def __init__(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.values = np.zeros(0, dtype=np.int64)

    def trim(self) -> bool:
        """Start afresh once the table is large; says whether it did."""
        full = len(self.hashes) > MOST_PIECES
        if full:
            self.__init__()
        return full

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each hash's value (0 if unknown), and which are known."""
        if not len(self.hashes):
            return np.zeros(len(hashes), dtype=np.int64), np.zeros(len(hashes), dtype=bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        return np.where(known, self.values[at], 0), known

    def add(self, hashes: np.ndarray, values: np.ndarray) -> None:
        both = np.concatenate((self.hashes, hashes))
        order = np.argsort(both, kind="stable")
        self.hashes, self.values = both[order], np.concatenate((self.values, values))[order]
