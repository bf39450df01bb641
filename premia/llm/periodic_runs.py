"""Stretches of text that repeat the same few words over and over, and texts without the repeats.

A run is a stretch of consecutive words with smallest period q (words q apart are equal) that holds
its period at least four times, has six words or more, and can't be extended. Runs come from a suffix
array with its inverse and common prefix lengths. Two suffixes that lie d words apart and share exactly
d words begin a square at the right end of a run. They part at one border of the suffix array, so for
each border the suffixes on its smaller side look for a partner on the other side. Rotating the squares
to the left gives the whole runs. All texts of a batch are handled at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.llm.words import Words, slices, split_words

LEAST_WORDS, LEAST_REPEATS = 6, 4
_BLOCK = 1 << 21
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def sort_suffixes(symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of texts laid end to end, and names for all stretches of 1, 2, 4, ... words.

    ``symbols`` must differ between texts, ``ends`` is where each word's text ends. Stretches have the
    same name if they are equal; one that would pass the end of its text shares its name with none.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    places = np.arange(n)
    fresh = np.concatenate(([True], symbols[order][1:] != symbols[order][:-1]))
    names = np.full(n + 1, -1, dtype=np.int32)
    names[order] = np.maximum.accumulate(np.where(fresh, places, 0))
    levels, size = [names], 1
    while True:
        shared = ~fresh | np.concatenate((~fresh[1:], [False]))
        places = places[shared]
        if not len(places):
            return order, levels
        own = order[places]
        later = own + size
        keys = names[own].astype(np.int64) * (n + 1) + np.where(later < ends[own], names[np.minimum(later, n)] + 1, 0)
        by_key = np.argsort(keys, kind="stable")
        keys, own = keys[by_key], own[by_key]
        order[places] = own
        fresh = np.concatenate(([True], keys[1:] != keys[:-1]))
        names = names.copy()
        names[own] = places[np.maximum.accumulate(np.where(fresh, np.arange(len(own)), 0))]
        levels.append(names)
        size *= 2


def common_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` share from their start."""
    a, b, total = a.copy(), b.copy(), np.zeros(len(a), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        step = (levels[k][a] == levels[k][b]).astype(np.int64) << k
        a, b, total = a + step, b + step, total + step
    return total


def common_words_before(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many words before ``a`` equal those before ``b``, for ``a`` below ``b`` in a text that begins at ``first``."""
    at = a.copy()
    for k in range(len(levels) - 1, -1, -1):
        back = at - (1 << k)
        names = levels[k]
        at = np.where((back >= first) & (names[np.maximum(back, 0)] == names[np.maximum(back + b - a, 0)]), back, at)
    return a - at


def _sides(shared: np.ndarray, borders: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes around each border that share as many words as the border does.

    Returns the first place on the left, where all share more, and the one after the last on the right.
    """
    least = [shared]
    while 1 << len(least) <= longest:
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    depth, left, right = shared[borders], borders - 1, borders + 1
    for k in range(len(least) - 1, -1, -1):
        window, last = least[k], len(least[k]) - 1
        low = left - (1 << k) + 1
        left = np.where((low >= 0) & (window[np.clip(low, 0, last)] > depth), low - 1, left)
        right = np.where((right <= last) & (window[np.minimum(right, last)] >= depth), right + (1 << k), right)
    return left, right


def _squares(order: np.ndarray, shared: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of the squares that no longer hold one word further right."""
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    room = (ends - firsts)[order[: len(shared) - 1]]
    borders = np.flatnonzero((shared[:-1] > 0) & (np.maximum(LEAST_REPEATS * shared[:-1], LEAST_WORDS) <= room))
    if not len(borders):
        return borders, borders
    low, high = _sides(shared, borders, int((ends - firsts).max()))
    on_left = borders - low <= high - borders
    begin, count = np.where(on_left, low, borders), np.where(on_left, borders - low, high - borders)
    other_low, other_high = np.where(on_left, borders, low), np.where(on_left, high, borders)
    starts, periods = [], []
    total = np.concatenate(([0], np.cumsum(count)))
    a = 0
    while a < len(borders):
        b = max(a + 1, int(np.searchsorted(total, total[a] + _BLOCK, side="right")) - 1)
        which = np.repeat(np.arange(a, b), count[a:b])
        suffix = order[begin[which] + np.arange(len(which)) - (total[which] - total[a])]
        depth = shared[borders[which]].astype(np.int64)
        for partner, start in ((suffix + depth, suffix), (suffix - depth, suffix - depth)):
            inside = np.flatnonzero((partner >= firsts[suffix]) & (partner < ends[suffix]))
            at = place[partner[inside]]
            hit = inside[(at >= other_low[which[inside]]) & (at < other_high[which[inside]])]
            starts.append(start[hit])
            periods.append(depth[hit])
        a = b
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run, in order; words count through all texts."""
    counts = np.diff(words.first_word)
    n = int(counts.sum())
    none = np.zeros(0, dtype=np.int64)
    if not n:
        return none, none, none
    text_of = np.repeat(np.arange(len(words)), counts)
    firsts, ends = words.first_word[:-1][text_of], words.first_word[1:][text_of]
    distinct, symbols = np.unique(words.hashes(), return_inverse=True)
    order, levels = sort_suffixes(text_of * len(distinct) + symbols, ends)
    shared = np.zeros(n + 1, dtype=np.int32)
    same = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    shared[same] = common_words(levels, order[same - 1], order[same])
    start, period = _squares(order, shared, firsts, ends)
    end = start + 2 * period
    start = start - common_words_before(levels, start, start + period, firsts[start])
    long = end - start >= np.maximum(LEAST_REPEATS * period, LEAST_WORDS)
    start, end, period = start[long], end[long], period[long]
    # Multiples of a period find the same stretch again.
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    least = np.ones(len(by), dtype=bool)
    least[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, length, period = start[least], (end - start)[least], period[least]
    by = np.lexsort((period, start))
    return start[by], length[by], period[by]


def join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Every text's kept words, with one space between."""
    which = np.flatnonzero(kept)
    sizes = words.ends[which] - words.starts[which] + 1
    stops = np.cumsum(sizes)
    data = np.empty(int(sizes.sum()), dtype=np.uint8)
    source = np.arange(len(data)) + np.repeat(words.starts[which] - (stops - sizes), sizes)
    data[:] = words.data[np.minimum(source, max(len(words.data) - 1, 0))] if len(data) else 0
    data[stops - 1] = 32
    # A text ends before the space behind its last word.
    last = np.searchsorted(which, words.first_word)
    offsets = np.concatenate(([0], stops))[last]
    filled = last[1:] > last[:-1]
    data = np.delete(data, offsets[1:][filled] - 1)
    offsets = offsets - np.concatenate(([0], np.cumsum(filled)))
    return pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text, and drop their repeats.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per row: ``doc_id``,
    ``n_words``, ``runs`` (first word, counted from 0, ``length`` and ``period``, in this order) and
    ``text``, the words joined by one space. Of each run only the first period stays, unless another
    run drops it. NULL and empty texts have no words, no runs and an empty text. Each row is handled on
    its own, so repeated and NULL ids do no harm.

    Words are compared by 64-bit hashes. A task needs memory in proportion to 4 MB of text, or to its
    longest text, times the binary logarithm of its longest repeated stretch.
    """
    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                words = split_words(rows.column("text"))
                start, length, period = find_runs(words)
                edges = np.bincount(start + period, minlength=len(words.starts) + 1) - np.bincount(start + length, minlength=len(words.starts) + 1)
                text_of = np.searchsorted(words.first_word, start, side="right") - 1
                found = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start - words.first_word[text_of], length, period)], fields=list(_RUN))
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, words.first_word), pa.int32()), found)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(words.first_word), pa.int64()), runs,
                                                  join_words(words, np.cumsum(edges)[:-1] == 0)], ["doc_id", "n_words", "runs", "text"])

    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return slim.mapInArrow(collapsed, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one that repeats most often, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is a run's length per period in thousandths, rounded down. Of runs that repeat
    equally often the first counts, then the one with the smaller period.
    """
    rank = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("often"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("top", F.array_max(rank)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"), F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"), "n_words")

