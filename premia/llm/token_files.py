"""Token ids of whole texts in binary files, with Elias-Fano coded document boundaries.

A file holds consecutive documents in ascending order of their id:

    magic, bytes per token id, rows without a document id, sizes of the next two parts
    document ids          Elias-Fano code
    document boundaries   Elias-Fano code: where each document's token ids begin, and their end
    token ids             end to end, 2 or 4 bytes each, little-endian

Files are written by tasks under names of their own. The table of files names those of the
attempts that succeeded, with each file's place in the order and the token ids before it.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.llm.elias_fano import EliasFano
from premia.llm.files import new_file, run_folder, shared_folder, ship_file
from premia.llm.pretokens import PieceTable, split_pieces
from premia.llm.words import slices

MAGIC = b"TOKENIDS"
_HEAD = struct.Struct("<8sqqqq")
END_OF_TEXT = 2
PARTITION_BYTES = 64 << 20


class TextEncoder:
    """Encodes whole texts with a tokenizer, each distinct piece once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = tuple(t.content for t in added.values())
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._start_afresh()

    def _start_afresh(self) -> None:
        self.table = PieceTable()
        self.ids = np.zeros(0, dtype=np.uint32)
        self.bounds = np.zeros(1, dtype=np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids end to end, and how many each text has."""
        if self.table.trim():
            self._start_afresh()
        pieces = split_pieces(texts, self.special)
        hashes, first, inverse = np.unique(pieces.hashes(), return_index=True, return_inverse=True)
        entries, known = self.table.find(hashes)
        new = np.flatnonzero(~known)
        raw = pieces.data.tobytes()
        spans = zip(pieces.starts[first[new]].tolist(), pieces.ends[first[new]].tolist())
        coded = [e.ids for e in self.tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in spans], add_special_tokens=False)]
        entries[new] = len(self.bounds) - 1 + np.arange(len(new))
        self.ids = np.concatenate((self.ids, np.fromiter((i for ids in coded for i in ids), np.uint32)))
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded))))
        self.table.add(hashes[new], entries[new])
        entries = entries[inverse]
        sizes = self.bounds[entries + 1] - self.bounds[entries]
        ends = np.concatenate((np.zeros(1, dtype=np.int64), np.cumsum(sizes)))
        places = np.repeat(self.bounds[entries] - ends[:-1], sizes) + np.arange(ends[-1])
        return self.ids[places], np.diff(ends[pieces.first_word])


@lru_cache(maxsize=2)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def pack_file(doc_ids: list[int | None], ids: list[np.ndarray], counts: np.ndarray, width: int) -> list[bytes]:
    """One file's content, in parts. Rows without a document id come first."""
    missing = sum(d is None for d in doc_ids)
    keys = EliasFano.encode(np.array(doc_ids[missing:], dtype=np.int64)).to_bytes()
    bounds = EliasFano.encode(np.concatenate((np.zeros(1, dtype=np.int64), np.cumsum(counts)))).to_bytes()
    return [_HEAD.pack(MAGIC, width, missing, len(keys), len(bounds)), keys, bounds, *(x.astype(f"<u{width}").tobytes() for x in ids)]


def read_file(system: pa.fs.FileSystem, path: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document's id, the token ids before it in the file, and its own token ids."""
    with system.open_input_file(path) as file:
        magic, width, missing, n_keys, n_bounds = _HEAD.unpack(file.read(_HEAD.size))
        if magic != MAGIC:
            raise ValueError(f"{path} holds no token ids")
        keys = EliasFano.from_bytes(file.read(n_keys)).values().tolist()
        bounds, start, end = EliasFano.from_bytes(file.read(n_bounds)), 0, 0
        for place, doc_id in enumerate([None] * missing + keys, 1):
            start, end = end, bounds[place]
            yield doc_id, start, np.frombuffer(file.read((end - start) * width), f"<u{width}").astype("<u4")


def read_document(uri: str, file: str, place: int) -> np.ndarray:
    """The token ids of one document by its place in a file, with two short reads and no scan."""
    system, folder = shared_folder(uri)
    with system.open_input_file(f"{folder}/{file}") as source:
        _, width, _, n_keys, n_bounds = _HEAD.unpack(source.read(_HEAD.size))
        source.seek(_HEAD.size + n_keys)
        bounds = EliasFano.from_bytes(source.read(n_bounds))
        start, end = bounds[place], bounds[place + 1]
        source.seek(_HEAD.size + n_keys + n_bounds + start * width)
        return np.frombuffer(source.read((end - start) * width), f"<u{width}").astype("<u4")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_OF_TEXT) -> DataFrame:
    """Encode every text, append ``end_id`` and write the files; returns the table of files.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. NULL and empty texts
    have the end id alone. Rows without a document id come first. Repeated ids stay apart.
    The table has one row per file: ``file_no`` in ascending order, ``file``, ``n_docs``,
    ``n_ids`` and ``ids_before``, the token ids in all files before it.
    """
    spark = docs.sparkSession
    name = ship_file(spark, tokenizer)
    ranged = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        made: list[tuple] = []
        doc_ids: list[int | None] = []
        ids: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        partition = TaskContext.get().partitionId()

        def flush() -> None:
            system, path = new_file(folder, ".ids")
            sizes = np.concatenate(counts)
            with system.open_output_stream(path) as file:
                for part in pack_file(doc_ids, ids, sizes, encoder.width):
                    file.write(part)
            made.append((partition << 32 | len(made), path.rpartition("/")[2], len(sizes), int(sizes.sum())))
            doc_ids.clear(), ids.clear(), counts.clear()

        for batch in batches:
            for rows in slices(batch):
                flat, sizes = encoder.encode(rows.column("text"))
                doc_ids += rows.column("doc_id").to_pylist()
                ids.append(np.insert(flat, np.cumsum(sizes), end_id).astype(f"<u{encoder.width}"))
                counts.append(sizes + 1)
                if sum(x.nbytes for x in ids) >= PARTITION_BYTES:
                    flush()
        if doc_ids:
            flush()
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], ["file_no", "file", "n_docs", "n_ids"])

    files = ranged.mapInArrow(write, "file_no long, file string, n_docs long, n_ids long").checkpoint()
    # One small row per file: a single ordered window suffices for the sums.
    before = F.sum("n_ids").over(Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1))
    return files.withColumn("ids_before", F.coalesce(before, F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read the files back: per document its id, the ids before it, their number and checksum."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = shared_folder(folder)
        for batch in batches:
            for file, before in zip(batch.column("file").to_pylist(), batch.column("ids_before").to_pylist()):
                rows = [(doc_id, before + start, len(ids), zlib.crc32(ids)) for doc_id, start, ids in read_file(system, f"{root}/{file}")]
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # A task for each file; with a count of their own, the few short rows aren't merged into one task.
    spread = files.select("file", "ids_before").repartitionByRange(max(1, files.count()), "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' token ids to files and report each document as read back from them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = run_folder(spark, "token-ids")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return read_token_files(write_token_files(docs, tokenizer, folder), folder)
