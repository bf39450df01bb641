"""The best documents for each item of a query set, by weighted term matches.

Every document is a vector of impacts, one for each of its terms that any item asks for. The vectors are
stored in order of their length. The longest are searched first; they give each item a score to beat.
The others follow in buckets of similar length. By the Cauchy-Schwarz inequality a bucket whose longest
vector can't reach an item's score is skipped. Inside a bucket, the largest impact of each term bounds
what the terms not looked at yet can add, so that common terms with small weights need no search. The
documents that are left are scored exactly, in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.llm.files import store
from premia.llm.words import slices, split_words

#: A term is a run of ASCII letters, digits and characters beyond ASCII.
BETWEEN = np.array([not (c >= 0x80 or chr(c).isalnum()) for c in range(256)])
#: Terms of all items that are searched in one pass, repeats counted; more take further passes.
PASS_TERMS = 5_000_000
BUCKET_ROWS, BUCKET_TERMS = 8192, 1_000_000
_LAST = np.iinfo(np.int64).max
_SLACK = 1 + 1e-9  # for rounding in bounds


@dataclass
class Items:
    """Query items: ``terms[first[i]:first[i + 1]]`` are the places of item i's terms in ``hashes``."""

    ids: list[int | None]
    hashes: np.ndarray
    first: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Items:
        """Rows that repeat an id are one item with the terms of all."""
        ids = rows.column("item_id").to_pylist()
        names = sorted(set(ids), key=lambda i: (i is None, i))
        place = {name: k for k, name in enumerate(names)}
        words = split_words(rows.column("text").combine_chunks(), BETWEEN)
        item = np.repeat(np.array([place[i] for i in ids], dtype=np.int64), np.diff(words.first_word))
        hashes, term = np.unique(words.hashes(lower=True), return_inverse=True)
        pairs = np.unique(item * max(1, len(hashes)) + term)
        item, term = np.divmod(pairs, max(1, len(hashes)))
        return cls(names, hashes, np.searchsorted(item, np.arange(len(names) + 1)), term)


def count_terms(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """Per document with any term: ``doc_id``, its number of terms, and how often those in ``hashes`` occur."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                words = split_words(rows.column("text"), BETWEEN)
                own = words.hashes(lower=True)
                place = np.minimum(np.searchsorted(hashes, own), max(0, len(hashes) - 1))
                known = np.flatnonzero(hashes[place] == own) if len(hashes) else place[:0]
                text_of = np.repeat(np.arange(len(words)), np.diff(words.first_word))
                pairs, often = np.unique(text_of[known] * len(hashes) + place[known], return_counts=True)
                text, term = np.divmod(pairs, max(1, len(hashes)))
                first = pa.array(np.searchsorted(text, np.arange(len(words) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(first, pa.array(c, pa.int32())) for c in (term, often)]
                out = pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(words.first_word), pa.int64()), *lists], ["doc_id", "n", "terms", "often"])
                yield out.filter(pa.array(np.diff(words.first_word) > 0))

    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return slim.mapInArrow(counted, "doc_id long, n long, terms array<int>, often array<int>")


def impacts(terms: np.ndarray, often: np.ndarray, m: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What each term adds to the score of its document, whose length measure is ``m``."""
    return weights[terms] * (1_000_000_000 * often // (1000 * often + 8 * m))


def _flat(lists: pa.Array, kind: type = np.int64) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind)


def _rows_of(lists: pa.Array) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))


def cut_buckets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``BUCKET_ROWS`` vectors with about ``BUCKET_TERMS`` terms, one vector at least."""
    last = np.cumsum(batch.column("terms").value_lengths().to_numpy(zero_copy_only=False))
    low = 0
    while low < batch.num_rows:
        full = int(np.searchsorted(last, (last[low - 1] if low else 0) + BUCKET_TERMS, side="right"))
        high = max(low + 1, min(full, low + BUCKET_ROWS))
        yield batch.slice(low, high - low)
        low = high


def measure_vectors(counts: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add each vector's length, the root of its squared impacts."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chain.from_iterable(map(cut_buckets, batches)):
            row = _rows_of(rows.column("terms"))
            m = rows.column("m").to_numpy(zero_copy_only=False)
            values = impacts(_flat(rows.column("terms")), _flat(rows.column("often")), m[row], weights).astype(float)
            length = np.sqrt(np.bincount(row, values * values, minlength=rows.num_rows))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(length)], [*rows.schema.names, "length"])

    return counts.mapInArrow(measured, "doc_id long, m long, terms array<int>, often array<int>, length double")


class Bucket:
    """Vectors of similar length, with the list of documents for each term."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray):
        self.ids = batch.column("doc_id").fill_null(_LAST).to_numpy(zero_copy_only=False)
        self.longest = float(batch.column("length").to_numpy(zero_copy_only=False).max())
        self.row, self.term = _rows_of(batch.column("terms")), _flat(batch.column("terms"))
        self.value = impacts(self.term, _flat(batch.column("often")), batch.column("m").to_numpy(zero_copy_only=False)[self.row], weights)
        self.first_of_row = np.searchsorted(self.row, np.arange(len(self.ids) + 1))
        by = np.argsort(self.term, kind="stable")
        self.row_by_term, self.value_by_term = self.row[by], self.value[by].astype(float)
        self.first_of_term = np.searchsorted(self.term[by], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights))
        np.maximum.at(self.most, self.term, self.value)

    def best(self, terms: np.ndarray, beat: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of documents that may be among the best ``k``, given that ``k`` others score ``beat``."""
        terms = terms[np.argsort(-self.most[terms], kind="stable")]
        # What the terms from each place on can add at most.
        rest = np.minimum(np.append(np.cumsum(self.most[terms][::-1])[::-1], 0), np.sqrt(np.arange(len(terms), -1, -1)) * self.longest) * _SLACK
        used = int(np.argmax(rest < max(beat, 1)))
        if not used:
            return self.ids[:0], self.ids[:0]
        spans = [slice(self.first_of_term[t], self.first_of_term[t + 1]) for t in terms[:used]]
        rows = np.concatenate([self.row_by_term[s] for s in spans])
        least = np.bincount(rows, np.concatenate([self.value_by_term[s] for s in spans]), minlength=len(self.ids))
        found = np.flatnonzero(least)
        if len(found) > k:
            beat = max(beat, np.partition(least[found], -k)[-k] / _SLACK)
        found = found[(least[found] + rest[used]) * _SLACK >= beat]
        return self.score(found, terms), self.ids[found]

    def score(self, rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """The exact scores of some documents."""
        if not len(rows):
            return np.zeros(0, dtype=np.int64)
        first, size = self.first_of_row[rows], np.diff(self.first_of_row)[rows]
        begin = np.cumsum(size) - size
        at = np.arange(int(size.sum())) + np.repeat(first - begin, size)
        return np.add.reduceat(np.where(np.isin(self.term[at], terms), self.value[at], 0), begin)


def search_vectors(vectors: DataFrame, items: Items, weights: np.ndarray, beat: np.ndarray, k: int) -> DataFrame:
    """Each task's best ``k`` documents per item that score ``beat`` or more; ``item`` is its place in ``items``."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach, bar = np.sqrt(np.diff(items.first)), beat.copy()
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for rows in chain.from_iterable(map(cut_buckets, batches)):
            bucket = Bucket(rows, weights)
            for item in np.flatnonzero((reach * bucket.longest * _SLACK >= bar) & (reach > 0)):
                scores, ids = bucket.best(items.terms[items.first[item] : items.first[item + 1]], int(bar[item]), k)
                if item in found:
                    scores, ids = np.concatenate((found[item][0], scores)), np.concatenate((found[item][1], ids))
                kept = np.lexsort((ids, -scores))[:k]
                kept = kept[scores[kept] > 0]
                found[item] = scores[kept], ids[kept]
                if len(kept) == k:
                    bar[item] = max(bar[item], scores[kept[-1]])
        for item, (scores, ids) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item), pa.int32()), pa.array(ids, mask=ids == _LAST), pa.array(scores)], ["item", "doc_id", "score"])

    return vectors.select("doc_id", "m", "terms", "often", "length").mapInArrow(searched, "item int, doc_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_pass(docs: DataFrame, items: Items, k: int) -> DataFrame:
    spark = docs.sparkSession
    counts = store(count_terms(docs, items.hashes), "term-counts")
    n_docs, n_terms = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(items.hashes))
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*")).toLocalIterator():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held], dtype=np.int64)

    # Decimals, since the product passes 64 bits on very large corpora.
    m = F.expr(f"10 + cast((cast(90 * n as decimal(20, 0)) * {n_docs}) div {max(1, n_terms)} as long)")
    measured = measure_vectors(counts.select("doc_id", m.alias("m"), "terms", "often"), weights).where("length > 0")
    # Equal lengths are dealt out by id, since copies have them.
    spread = measured.withColumn("_deal", F.xxhash64("doc_id", "m")).repartitionByRange(F.desc("length"), "_deal")
    vectors = store(spread.sortWithinPartitions(F.desc("length")).drop("_deal"), "impact-vectors")

    share = min(0.5, max(0.01, 4 * BUCKET_ROWS / max(1, n_docs)))
    cut = vectors.agg(F.percentile_approx("length", F.lit(1 - share), F.lit(1000))).first()[0] or 0.0
    none = np.ones(len(items.ids), dtype=np.int64)
    first = store(_best(search_vectors(vectors.where(F.col("length") >= cut), items, weights, none, k), k).drop("rank"), "first-found")
    beat = none.copy()
    for item, score in first.groupBy("item").agg(F.min("score"), F.count("*").alias("n")).where(F.col("n") == k).drop("n").toLocalIterator():
        beat[item] = score
    reach = np.sqrt(np.diff(items.first))
    least = float((beat[reach > 0] / reach[reach > 0]).min(initial=np.inf)) / _SLACK
    others = vectors.where((F.col("length") < cut) & (F.col("length") >= F.lit(least)))
    names = spark.createDataFrame(list(enumerate(items.ids)), "item int, item_id long")
    best = _best(first.unionByName(search_vectors(others, items, weights, beat, k)), k)
    return best.join(names, "item").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Rank all documents for each item, and return its best ``k`` with a score above 0.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are
    ignored. Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased.
    A term's weight falls with the number of documents that hold it. Its impact grows with its occurrences
    in a document, by less each time and by less in long documents. A score sums both, multiplied, over
    the item's distinct terms. Equal scores are ranked by id, NULL last.

    Returns ``item_id``, ``rank``, ``doc_id`` and ``score``. Items without a match have no rows. Rows of
    ``items`` that repeat an id are one item with the terms of all; rows of ``docs`` that repeat an id are
    ranked one by one. NULL and empty texts have no terms and count nowhere.

    Terms are compared by 64-bit hashes. Each pass over ``docs`` answers items with about ``PASS_TERMS``
    terms in all, which is what the driver and each task hold.
    """
    spark = docs.sparkSession
    asked = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    size = asked.agg(F.sum(F.octet_length("text") / 4)).first()[0] or 0
    n_passes = math.ceil(size / PASS_TERMS) or 1
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for number in range(n_passes):
        own = Items.of(asked.where(F.pmod(F.xxhash64("item_id"), F.lit(n_passes)) == number).toArrow())
        if len(own.terms):
            found = found.unionByName(_search_pass(docs, own, k))
    return found


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
