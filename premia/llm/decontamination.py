"""Benchmark passages in training documents, found by spaced seeds.

A seed is a mask over consecutive words. Where two texts agree on all words that a mask reads,
their hashes are equal, whatever the words at its gaps are. The masks are chosen so that every passage
that counts has a hit, wherever its changed words are. Items of fewer than ten words have masks for
every choice of the words that a passage must share. Around every hit the two texts are laid side by
side, and the best aligned stretch decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.llm.words import mix, slices, split_words

SHORT_ITEM = 10  # from so many words on, items share masks
#: Equal words of a passage, and how many of them a mask reads. More words read hit less by chance, but take more masks.
SEEDS = {12: 8, 8: 6}
BLOCK_BYTES = 8 << 20
CHANGED_WORD = -3  # a changed word undoes three equal ones
_FILTER_BITS = 24

# Everything but letters, digits and non-ASCII characters parts words here.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def short_masks(size: int, least_equal: int) -> list[str]:
    """Masks for every choice of ``least_equal`` among ``size`` words, without gaps at their ends."""
    chosen = combinations(range(size), least_equal)
    return sorted({"".join("1" if k in reads else "0" for k in range(size)).strip("0") for reads in chosen})


def passage_patterns(n_equal: int) -> list[str]:
    """How each passage with ``n_equal`` equal words or more may begin, up to that word: 1 equal, 0 changed.

    Its score never falls below 0 on the way, or the best stretch would begin later.
    """
    found, open_ = [], [("1", 1, 1)]
    while open_:
        pattern, ones, score = open_.pop()
        if ones == n_equal:
            found.append(pattern)
            continue
        open_.append((pattern + "1", ones + 1, score + 1))
        if score + CHANGED_WORD >= 0:
            open_.append((pattern + "0", ones, score + CHANGED_WORD))
    return found


@lru_cache
def long_masks(least_equal: int) -> tuple[str, ...]:
    """Few masks of which every passage with ``least_equal`` equal words has one without a changed word."""
    n_equal = next((n for n in SEEDS if n <= least_equal), least_equal)
    reads = SEEDS.get(n_equal, max(1, n_equal - 2))
    patterns = [(int(p, 2), len(p)) for p in passage_patterns(n_equal)]
    hits = {}
    for mask in short_masks(n_equal + 2, reads):
        bits = int(mask, 2)
        hits[mask] = {k for k, (p, size) in enumerate(patterns) if any((p >> at) & bits == bits for at in range(size - len(mask) + 1))}
    chosen, left = [], set(range(len(patterns)))
    while left:
        best = max(hits, key=lambda mask: (len(hits[mask] & left), -len(mask), mask))
        chosen.append(best)
        left -= hits[best]
    return tuple(chosen)


@dataclass
class SeedIndex:
    """The seeds of a block of benchmark items, sorted by hash."""

    words: np.ndarray
    first_word: np.ndarray
    item_ids: pa.Array
    masks: list[str]
    seeds: np.ndarray
    places: np.ndarray
    present: np.ndarray

    @classmethod
    def build(cls, items: pa.Table, least_words: int, item_share: float) -> "SeedIndex":
        items = items.combine_chunks()
        item_ids, texts = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in items.select(["item_id", "text"]).columns)
        found = split_words(texts, BREAKS)
        hashes = found.hashes(lower=True)
        inside = np.searchsorted(found.first_word, np.arange(len(hashes)), side="right") - 1
        sizes = np.diff(found.first_word)[inside]
        masks: dict[str, list[int]] = {}
        for size in np.unique(np.minimum(sizes, math.ceil(least_words / item_share) + SHORT_ITEM)).tolist():
            least_equal = max(1, math.ceil(min(least_words, item_share * size)))
            for mask in short_masks(size, least_equal) if size < SHORT_ITEM else long_masks(least_equal):
                masks.setdefault(mask, []).append(size)
        seeds, places = [], []
        for k, (mask, for_sizes) in enumerate(masks.items()):
            own = mask_hashes(hashes, mask, k)
            fits = np.arange(len(own)) + len(mask) <= found.first_word[inside[: len(own)] + 1]
            fits &= np.isin(np.minimum(sizes[: len(own)], math.ceil(least_words / item_share) + SHORT_ITEM), for_sizes)
            seeds.append(own[fits]), places.append(np.flatnonzero(fits))
        seeds, places = np.concatenate([np.zeros(0, np.uint64), *seeds]), np.concatenate([np.zeros(0, np.int64), *places])
        order = np.argsort(seeds, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, dtype=bool)
        present[seeds >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(hashes, found.first_word, item_ids, list(masks), seeds[order], places[order], present)


def mask_hashes(hashes: np.ndarray, mask: str, salt: int) -> np.ndarray:
    """The hash of the words that a mask reads, at every place where it fits the array."""
    count = max(0, len(hashes) - len(mask) + 1)
    out = np.full(count, salt + 1, dtype=np.uint64)
    for k, read in enumerate(mask):
        if read == "1":
            out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
    return mix(out)


def best_stretch(equal: np.ndarray) -> tuple[int, int]:
    """The aligned stretch with the highest score: +1 for an equal word, CHANGED_WORD for another. The longest of several."""
    sums = np.concatenate(([0], np.cumsum(np.where(equal, 1, CHANGED_WORD))))
    low = np.minimum.accumulate(sums)
    begins = np.maximum.accumulate(np.where(np.concatenate(([True], low[1:] < low[:-1])), np.arange(len(sums)), 0))
    ends = np.flatnonzero(sums - low == (sums - low).max())
    end = int(ends[np.argmax(ends - begins[ends])])
    return int(begins[end]), end


def find_passages(texts: pa.Array, index: SeedIndex, least_words: int, item_share: float) -> list[tuple[int, int, int, int, int]]:
    """Per text and benchmark item with a shared passage: text, item, first word, words and equal words."""
    words = split_words(texts, BREAKS)
    hashes = words.hashes(lower=True)
    pairs = []
    for k, mask in enumerate(index.masks):
        own = mask_hashes(hashes, mask, k)
        at = np.flatnonzero(index.present[own >> np.uint64(64 - _FILTER_BITS)])
        low, high = np.searchsorted(index.seeds, own[at]), np.searchsorted(index.seeds, own[at], side="right")
        times = high - low
        where = np.repeat(low - np.concatenate(([0], np.cumsum(times)[:-1])), times) + np.arange(times.sum()) if len(at) else low
        pairs.append(np.stack((np.repeat(at, times), index.places[where]), axis=1))
    hits = np.concatenate([np.zeros((0, 2), dtype=np.int64), *pairs])
    text = np.searchsorted(words.first_word, hits[:, 0], side="right") - 1
    item = np.searchsorted(index.first_word, hits[:, 1], side="right") - 1
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for t, i, shift in np.unique(np.stack((text, item, hits[:, 0] - hits[:, 1]), axis=1), axis=0).tolist():
        first, last = index.first_word[i], index.first_word[i + 1]
        if (t, i) in best and best[t, i][2] == last - first:
            continue
        low, high = max(words.first_word[t], first + shift), min(words.first_word[t + 1], last + shift)
        equal = hashes[low:high] == index.words[low - shift : high - shift]
        a, b = best_stretch(equal)
        same = int(equal[a:b].sum())
        if same >= min(least_words, item_share * (last - first)) and same > best.get((t, i), (0, 0, 0))[2]:
            best[t, i] = (int(low + a - words.first_word[t]), b - a, same)
    return [(t, i, *found) for (t, i), found in best.items()]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, least_words: int = 13, item_share: float = 0.8,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find documents that hold passages of benchmark items, also with some words changed.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns
    are left out. A passage counts from ``least_words`` equal words on, or from ``item_share`` of a
    shorter item. One row per document row and item: ``doc_id``, ``item_id``, ``first_word``,
    ``n_words`` and ``n_equal``. NULL and empty texts on either side match nothing. An item of
    one word is found wherever that word is. Benchmarks are sent to the executors in blocks of about
    ``block_bytes``, so that each fits in memory; the documents are read once per block.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def search(k: int) -> DataFrame:
        index = spark.sparkContext.broadcast(SeedIndex.build(items.where(block == k).toArrow(), least_words, item_share))

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slices(batch):
                    passages = find_passages(rows.column("text"), index.value, least_words, item_share)
                    if passages:
                        text, item, *rest = (np.array(c) for c in zip(*passages))
                        yield pa.RecordBatch.from_arrays(
                            [rows.column("doc_id").take(pa.array(text)), index.value.item_ids.take(pa.array(item)), *(pa.array(c, pa.int64()) for c in rest)],
                            ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        return docs.mapInArrow(found, "doc_id long, item_id long, first_word long, n_words long, n_equal long")

    out = search(0)
    for k in range(1, blocks):
        out = out.union(search(k))
    return out


def document_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return benchmark_passages(read("documents"), read("benchmark"))
