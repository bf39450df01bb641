"""Near copies: a grouped prefix join on the Jaccard similarity of word shingles.

1.  Every text becomes a set of hashed shingles. Its prefix is the part with the lowest hashes,
    long enough that two similar sets share several shingles of their prefixes.
2.  Documents with the same prefix and set size form one group.
3.  Of its prefix, each group keeps the shingles that the fewest groups have. Similar sets must
    still share one of them, while passages that many documents quote drop out. Groups of
    compatible size that share such a shingle are candidates; they fall into small clusters.
4.  The clusters are expanded into their distinct texts, and similarities are computed exactly.

No link is lost, and pairs are never listed: within a cluster a search follows the links.
Clusters too large for one task are cut into tiles, and every pair of tiles is searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.llm.components import connected_components
from premia.llm.files import store
from premia.llm.words import mix, slices, split_words, windows

TILE_SHINGLES = 8_000_000


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` words, A-Z in lower case, as ascending hashes.

    A text with fewer words has one shingle of all of them; one without words has none.
    """
    words = split_words(texts)
    hashes = words.hashes(lower=True)
    shingles = windows(hashes, size)
    out = []
    for low, high in zip(words.first_word[:-1].tolist(), words.first_word[1:].tolist()):
        if high - low >= size:
            own = np.sort(shingles[low : high - size + 1])
            out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            out.append(windows(hashes[low:high], high - low) if high > low else hashes[:0])
    return out


def fingerprint(own: np.ndarray) -> tuple[int, int]:
    """Two 64-bit values that are the same for equal sets only."""
    return int(np.bitwise_xor.reduce(own).view(np.int64)), int(mix(own).sum(dtype=np.uint64).view(np.int64))


def fewest_shared(size: int, percent: int) -> int:
    """The smallest overlap of a set of this size with any similar one, which is also that one's least size."""
    return -(-percent * size // 100)


def spare(size: int) -> int:
    """How many shingles the prefixes of similar sets share at least; grows with the size."""
    return size // 10 + 1


def _gather(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The places from each start to its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum()) if len(sizes) else starts


class _Postings:
    """Which sets hold each shingle among the first few of theirs."""

    def __init__(self, shingles: np.ndarray, owners: np.ndarray, n_shingles: int):
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.owners = shingles[order], owners[order]
        self.starts = np.searchsorted(self.shingles, np.arange(n_shingles + 1))

    def of(self, shingles: np.ndarray) -> np.ndarray:
        return self.owners[_gather(self.starts[shingles], self.starts[shingles + 1])]

    def keep(self, wanted: np.ndarray) -> "_Postings":
        rest = wanted[self.owners]
        return _Postings(self.shingles[rest], self.owners[rest], len(self.starts) - 1)


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component numbers of sets, linked where 100 x intersection >= percent x union.

    Shingles are ordered from the rarest to the most common. Of two similar sets, the smaller one then
    shares a shingle of its short prefix with the longer prefix of the other, so that only prefixes are
    searched. What a whole template has in common comes last and brings no two pages together. The search
    asks one set at a time for its links to those not reached yet, and drops the others as it goes on, so
    that a dense cluster takes few comparisons.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    first = np.concatenate(([0], np.cumsum(sizes)))
    _, shingle, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(often), dtype=np.int64)
    rank[np.argsort(often, kind="stable")] = np.arange(len(often))
    owner = np.repeat(np.arange(count), sizes)
    shingle = rank[shingle]
    shingle = shingle[np.lexsort((shingle, owner))]
    place = np.arange(len(shingle)) - first[owner]
    n_long = sizes + 1 + -percent * sizes // 100
    n_short = sizes + 1 + -2 * percent * sizes // (100 + percent)
    long, short = (_Postings(shingle[place < n[owner]], owner[place < n[owner]], len(often)) for n in (n_long, n_short))
    component, asked = np.full(count, -1), np.zeros(len(often), dtype=bool)
    waiting, indexed = count, count
    for seed in range(count):
        if component[seed] >= 0:
            continue
        component[seed], queue = seed, [seed]
        waiting -= 1
        while queue and waiting:
            if waiting * 2 < indexed:
                long, short, indexed = long.keep(component < 0), short.keep(component < 0), waiting
            at = queue.pop()
            own = shingle[first[at] : first[at + 1]]
            near = np.concatenate((short.of(own[: n_long[at]]), long.of(own[: n_short[at]])))
            near = np.unique(near[component[near] < 0])
            near = near[100 * np.minimum(sizes[near], sizes[at]) >= percent * np.maximum(sizes[near], sizes[at])]
            if not len(near):
                continue
            asked[own] = True
            shared = np.add.reduceat(asked[shingle[_gather(first[near], first[near + 1])]], np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
            asked[own] = False
            near = near[100 * shared >= percent * (sizes[near] + sizes[at] - shared)]
            component[near] = seed
            queue += near.tolist()
            waiting -= len(near)
    return component


def _signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document its set's size, fingerprint and prefix."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                sets = shingle_sets(rows.column("text"), size)
                prints = [fingerprint(s) if len(s) else (None, None) for s in sets]
                heads = [s[: len(s) - fewest_shared(len(s), percent) + spare(len(s))].view(np.int64) for s in sets]
                heads = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum([len(h) for h in heads]))), pa.int32()), pa.array(np.concatenate(heads)))
                columns = [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                           *(pa.array([p[k] for p in prints], pa.int64()) for k in (0, 1)), heads]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "print_a", "print_b", "head"])

    return docs.mapInArrow(signed, "doc_id long, n_shingles long, print_a long, print_b long, head array<long>")


def _candidate_links(groups: DataFrame, percent: int) -> DataFrame:
    """Links between groups of compatible size that share a rare shingle of their prefixes."""
    count = F.col("n_shingles")
    partner = F.ceil(count * percent / 100)
    # Prefix sizes follow from set sizes, so that the many postings stay short.
    n_head = F.least(count, count - partner + F.floor(count / 10) + 1)
    tries = n_head - F.floor(partner / 10)  # all but what the prefixes share anyway
    postings = groups.select("group", count.cast("int").alias("n_shingles"), F.explode("head").alias("shingle"))
    often = postings.groupBy("shingle").agg(F.count("*").alias("n_groups")).where("n_groups > 1")
    shared = postings.join(often.hint("shuffle_hash"), "shingle")
    own = Window.partitionBy("group")
    rare = (shared.withColumn("n_shared", F.count("*").over(own))
            .withColumn("turn", F.row_number().over(own.orderBy("n_groups", "shingle")))
            .where(n_head - F.col("n_shared") + F.col("turn") <= tries))
    width = -math.log(percent / 100) * (1 + 1e-9)
    band = F.floor(F.log(count) / width) if width else count
    near = store(rare.select("group", "shingle", F.explode(F.array(band, band + 1)).alias("band")), "postings")
    hubs = near.groupBy("shingle", "band").agg(F.min("group").alias("hub"), F.count("*").alias("n")).where("n > 1")
    return near.join(hubs, ["shingle", "band"]).where("group <> hub").select(F.col("group").alias("a"), F.col("hub").alias("b")).distinct()


def _search(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Exact links within each block of texts: per text, the first text of its component there."""
    def searched(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        sets = [s for rows in block.to_batches() for part in slices(rows) for s in shingle_sets(part.column("text"), size)]
        a, b = block.column("print_a").to_pylist(), block.column("print_b").to_pylist()
        # Rows of one document id may hold several texts; each class takes its own.
        mine = {fingerprint(s): i for i, s in enumerate(sets) if fingerprint(s) == (a[i], b[i])}
        kept = sorted(mine.values())
        label = link_sets([sets[i] for i in kept], percent)
        columns = [pa.array([column[i] for i in where], pa.int64())
                   for where in (kept, [kept[k] for k in label]) for column in (a, b)]
        return pa.Table.from_arrays(columns, ["print_a", "print_b", "to_a", "to_b"])

    blocks = members.select("block", "print_a", "print_b", "text").groupBy("block")
    return blocks.applyInArrow(searched, "print_a long, print_b long, to_a long, to_b long")


def near_copy_components(docs: DataFrame, size: int = 5, percent: int = 80, tile_shingles: int = TILE_SHINGLES) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; other columns are left out. Returns
    one row per input row: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``, the
    smallest document id that links lead to, its own included. Texts that are NULL, empty or
    white space link with nothing, equal ones included. A NULL document id stays apart, with a
    NULL component. Rows that repeat an id are compared by their own texts.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    key = ["print_a", "print_b"]
    signed = _signatures(docs, size, percent).withColumn("prefix", F.xxhash64("head", "n_shingles"))
    signed = store(signed, "signatures")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    groups = filled.groupBy("prefix", "n_shingles").agg(F.min("doc_id").alias("group"), F.min_by("head", "doc_id").alias("head"))
    classes = store(filled.groupBy(*key, "n_shingles", "prefix").agg(F.min("doc_id").alias("first_id")), "classes")
    clusters = connected_components(_candidate_links(groups, percent))

    named = classes.join(groups.drop("head"), ["prefix", "n_shingles"]).join(clusters, F.col("group") == F.col("node"), "left")
    named = store(named.select(*key, "first_id", "n_shingles", F.coalesce("component", "group").alias("cluster")), "clusters")
    totals = named.groupBy("cluster").agg(F.count("*").alias("n_classes"), F.sum("n_shingles").alias("n_all")).where("n_classes > 1")
    tiles = F.ceil(F.col("n_all") / tile_shingles)
    members = named.join(totals, "cluster").select(
        *key, F.col("first_id").alias("doc_id"), "cluster", tiles.alias("tiles"), F.pmod(F.xxhash64(*key), tiles).alias("tile"))
    # A text goes to one block for each pair of tiles that its own tile is in; most clusters have one tile.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("tiles") - 1, F.lit(0))))
    members = members.withColumn("other", other).select(
        *key, "doc_id", F.struct("cluster", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b")).alias("block"))
    found = _search(members.join(docs, "doc_id"), size, percent).where("print_a <> to_a or print_b <> to_b")

    ids = classes.select(*key, "first_id")
    links = (found.join(ids, key).withColumnRenamed("first_id", "a").drop(*key)
             .join(ids.toDF("to_a", "to_b", "b"), ["to_a", "to_b"]).select("a", "b"))
    joined = connected_components(links)
    named = ids.join(joined, F.col("first_id") == F.col("node"), "left").select(*key, F.coalesce("component", "first_id").alias("component_id"))
    return signed.join(named, key, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share 90 % or more of their three-word shingles, by component."""
    return near_copy_components(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3, percent=90)
