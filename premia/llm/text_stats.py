"""Statistics of whole texts that quality rules and classifiers build on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.llm.words import WHITE, Words, mix, slices, split_words, text_sums, windows

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
MARKS = np.isin(np.arange(256), [ord(c) for c in "!?"])
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_DIGITS = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_LETTERS = _UPPER | ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 0xC0)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_upper", "n_digits",
          "n_marks", "n_same_next")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once, all occurrences marked."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), dtype=bool)
    out[order] = np.concatenate((same, [False])) | np.concatenate(([False], same)) if len(keys) else out
    return out


def count_texts(texts: pa.Array) -> list[np.ndarray]:
    """The ``COUNTS`` of every text."""
    words = split_words(texts)
    data, starts, first = words.data, words.text_starts, words.first_word
    n_texts, n_words = len(words), np.diff(first)
    hashes = words.hashes()
    text_of = np.repeat(np.arange(n_texts), n_words)
    salt = mix(np.arange(1, n_texts + 1))

    runs = windows(hashes, 3)
    whole = np.flatnonzero(text_of[: len(runs)] == text_of[2:]) if len(runs) else np.zeros(0, dtype=np.int64)
    again = whole[_repeated(runs[whole] ^ salt[text_of[whole]])]
    repeated = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        repeated[again + k] = True

    ends = np.union1d(np.flatnonzero(data == 10), starts[1:])  # a text's last line ends with the text
    ends = ends[ends > 0] if len(data) else ends[:0]
    begins = np.concatenate(([0], ends[:-1]))[: len(ends)]
    begins = begins + (data[np.minimum(begins, len(data) - 1)] == 10) if len(data) else begins
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, begins)
    begins, ends = begins[filled], ends[filled]
    line_text = np.searchsorted(starts, begins, side="right") - 1
    lines = Words(data, starts, begins, ends, first).hashes() ^ salt[line_text]
    n_lines = np.bincount(line_text, minlength=n_texts)
    distinct = np.unique(lines, return_index=True)[1]
    n_dup = n_lines - np.bincount(line_text[distinct], minlength=n_texts)

    same_next = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
    count = lambda flags: text_sums(flags, starts)
    return [n_words, count(~WHITE[data] & ((data & 0xC0) != 0x80)), count(SYMBOLS[data]), n_dup,
            np.bincount(text_of[repeated], minlength=n_texts), n_lines, count(_LETTERS[data]), count(_UPPER[data]), count(_DIGITS[data]),
            count(MARKS[data]), np.bincount(text_of[1:][same_next], minlength=n_texts)]


def text_statistics(docs: DataFrame) -> DataFrame:
    """The ``COUNTS`` of every row's ``text``, with its ``doc_id`` and ``lang``; NULL and empty texts have zeros.

    Words are runs of characters other than ASCII white space. ``word_chars`` are code points in
    words, ``n_symbols`` characters of ``#*$%&|<>``, ``n_lines`` lines with a word, ``n_dup_lines``
    those equal to an earlier one, ``n_repeat_words`` words in 3-word runs that occur twice or more.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                columns = [pa.array(c, pa.int64()) for c in count_texts(rows.column("text"))]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("lang"), *columns], ["doc_id", "lang", *COUNTS])

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    slim = docs.select(F.col("doc_id").cast("long"), lang.cast("string").alias("lang"), F.col("text").cast("string"))
    return slim.mapInArrow(counted, "doc_id long, lang string, " + ", ".join(f"{c} long" for c in COUNTS))


#: Measures of a text, each one count per another. High values are typical of some kind of bad text.
MEASURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "same_next_share": ("n_same_next", "n_words"),
    "upper_share": ("n_upper", "n_letters"),
    "mark_share": ("n_marks", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "word_length": ("word_chars", "n_words"),
}


def measure(name: str) -> Column:
    """A measure as a column over the text statistics; 0 where there is nothing to count."""
    part, whole = MEASURES[name]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))
