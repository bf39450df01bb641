"""Token counts of texts by a compiled finite-state tokenizer.

Byte-level BPE never merges across the pieces that ``pretokens`` cuts, so a text's tokens are
the sum over its pieces. Within a piece, the tokens of every prefix are those of a shorter
prefix plus one last token. Which last token that is depends only on the last tokens at the
few positions from which a longer token could still grow. These make up the states of a
deterministic transducer over bytes, whose transitions carry the change in the number of
tokens. States and transitions are compiled from the merge list when a text first needs them.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from premia.llm.files import ship_file
from premia.llm.pretokens import PieceTable, split_pieces
from premia.llm.words import slices, text_bytes

MOST_TRANSITIONS = 2_000_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenTransducer:
    """Counts the tokens of a piece, one byte at a time."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        letters = _byte_letters()
        spelt = lambda token: bytes(letters[c] for c in token)
        pairs = [(spelt(a), spelt(b)) for a, b in merges]
        self.rank = {pair: r for r, pair in reversed(list(enumerate(pairs)))}
        self.parts: dict[bytes, tuple[bytes, bytes]] = {}
        tokens = {bytes([b]) for b in range(256)} & {spelt(t) for t in vocabulary if all(c in letters for c in t)}
        for a, b in pairs:
            # A token that its own bytes do not merge to never comes out.
            if a + b not in tokens and a in tokens and b in tokens:
                if self._stays_cut(self._edge(a, 1), self._edge(b, 0), before=self.rank[a, b]):
                    tokens.add(a + b)
                    self.parts[a + b] = (a, b)
        self.tokens = tokens
        self.may_join = {(a, b[0]) for a, b in pairs}
        self.prefixes = {t[:k] for t in tokens for k in range(1, len(t))}
        self.forget()

    def forget(self) -> None:
        """Start compiling afresh; what is counted stays the same."""
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.moves: dict[int, tuple[int, int]] = {}
        self._number((b"", ((),), (0,)))

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    @lru_cache(maxsize=1 << 17)
    def _edge(self, token: bytes, side: int) -> tuple[tuple[bytes, float, float], ...]:
        """The parts at one end of a token while it is merged, with the ranks that make and end each."""
        spans, end = [], math.inf
        while token in self.parts:
            made = self.rank[self.parts[token]]
            spans.append((token, made, end))
            token, end = self.parts[token][side], made
        return ((token, -1, end), *spans[::-1])

    def _stays_cut(self, left: tuple, right: tuple, before: float = math.inf) -> bool:
        """Whether two tokens with these edges never merge across the border between them.

        Parts merge if both exist at a time and their pair is due before either ends; of
        equal pairs, the one further left comes first. ``before`` leaves out later ranks.
        """
        rank = self.rank
        for a, made_a, end_a in left:
            for b, made_b, end_b in right:
                if made_b < end_a and made_a <= end_b:
                    due = rank.get((a, b))
                    if due is not None and due < before and due < end_a and due <= end_b:
                        return False
        return True

    def _move(self, number: int, byte: int) -> tuple[int, int]:
        """Compile the transition from a state by a byte: the next state and the tokens added.

        A state holds the bytes that a longer token may begin with. For each position in them it
        has what can still merge of the last token before it, and the tokens up to it, less
        those up to the end.
        """
        seen, lasts, counts = self.states[number]
        seen += bytes((byte,))
        for k, count in enumerate(counts):
            if count is not None and seen[k:] in self.tokens and self._stays_cut(lasts[k], self._edge(seen[k:], 0)):
                break
        added = counts[k] + 1
        size, prefixes, may_join = len(seen), self.prefixes, self.may_join
        next_lasts, next_counts, first = [], [], size
        for j in range(size):
            if seen[j:] in prefixes and counts[j] is not None:
                first = min(first, j)
                next_lasts.append(tuple([x for x in lasts[j] if (x[0], seen[j]) in may_join]))
                next_counts.append(counts[j] - added)
            elif first < size:
                next_lasts.append(())
                next_counts.append(None)
        state = (seen[first:], (*next_lasts, self._edge(seen[k:], 1)), (*next_counts, 0))
        return self._number(state), added

    def count(self, piece: bytes) -> int:
        """The number of tokens of one piece."""
        if len(self.moves) > MOST_TRANSITIONS:
            self.forget()
        state = total = 0
        moves = self.moves
        for byte in piece:
            at = state << 8 | byte
            move = moves.get(at)
            if move is None:
                move = moves[at] = self._move(state, byte)
            state = move[0]
            total += move[1]
        return total


@lru_cache(maxsize=2)
def _compiled(path: str) -> tuple[TokenTransducer, PieceTable, tuple[str, ...]]:
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    special = tuple(t["content"] for t in spec["added_tokens"])
    return TokenTransducer(model["vocab"], merges), PieceTable(), special


def text_token_counts(texts: pa.Array, path: str) -> np.ndarray:
    """The number of tokens of each text, without special tokens at its ends."""
    transducer, table, special = _compiled(path)
    table.trim()
    pieces = split_pieces(texts, special)
    hashes, first, inverse = np.unique(pieces.hashes(), return_index=True, return_inverse=True)
    values, known = table.find(hashes)
    marks = {s.encode() for s in special}
    raw = pieces.data.tobytes()
    new = np.flatnonzero(~known)
    spans = zip(pieces.starts[first[new]].tolist(), pieces.ends[first[new]].tolist())
    values[new] = [1 if (piece := raw[a:b]) in marks else transducer.count(piece) for a, b in spans]
    table.add(hashes[new], values[new])
    sums = np.concatenate((np.zeros(1, dtype=np.int64), np.cumsum(values[inverse])))
    return np.diff(sums[pieces.first_word])


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` to every row, for the byte-level BPE in the JSON file ``tokenizer``.

    NULL texts count as empty and have no tokens. Special strings inside a text are one token
    each. All other columns stay; columns of these two names are replaced.
    """
    name = ship_file(docs.sparkSession, tokenizer)
    docs = docs.drop("n_bytes", "n_tokens")
    schema = T.StructType([*docs.schema, T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = SparkFiles.get(name)
        for batch in batches:
            for rows in slices(batch, text):
                texts = rows.column(text)
                sizes = np.diff(text_bytes(texts)[1])
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(sizes, pa.int64()), pa.array(text_token_counts(texts, path))],
                    [*rows.schema.names, "n_bytes", "n_tokens"])

    return docs.mapInArrow(counted, schema)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, tokenizer).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
