"""Runs of repeated words against a search that tries every period."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from premia.llm import periodic_runs


def runs_by_trying(words):
    """Every longest stretch in which words q apart are equal, smallest q first."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def collapsed(words, runs):
    dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def made_up_texts():
    draw = random.Random(5)
    texts = [None, "", " \n\t", "a", "a " * 6, "a " * 5, "\x0ba\x0ca a a a a", "é " * 9 + "É", "a b " * 50_000 + "c"]
    for _ in range(600):
        letters, words = draw.choice(["a", "ab", "abc", "abcdefgh"]), []
        while len(words) < draw.randint(0, 150):
            unit = [draw.choice(letters) for _ in range(draw.randint(1, 9))]
            words += unit * draw.choice([1, 1, draw.randint(2, 8)]) + unit[: draw.randint(0, len(unit))]
        texts.append(draw.choice(["", " "]) + draw.choice([" ", "\n", " \t "]).join(words))
    return texts


def test_runs_equal_a_search_of_all_periods(spark):
    texts = made_up_texts()
    got = periodic_runs.collapse_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(got) == len(texts)
    for row in got:
        words = (texts[row.doc_id] or "").split()
        want = runs_by_trying(words) if len(words) < 10_000 else [(0, 100_000, 2)]
        assert (row.n_words, [tuple(r) for r in row.runs], row.text) == (len(words), want, collapsed(words, want)), words[:200]


def test_digests(spark):
    # The second run repeats as often as the first; a longer one repeats less often.
    text = "x " + "a b " * 4 + "y " + "c d " * 4 + "z " + "e f g h " * 3
    rows = [(1, text), (1, text), (None, None), (2, "q " * 7 + "r s " * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"runs": F.lit(1), "n_words": F.lit("clash")})
    got = sorted((tuple(r) for r in periodic_runs.run_digests(docs).collect()), key=str)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    first = (1, 2, 1, 8, 2, 4000, digest("1,8,2\n10,8,2\n"), digest("x a b y c d z e f g h e f g h e f g h"), 31)
    assert got == [first, first, (2, 2, 0, 7, 1, 7000, digest("0,7,1\n7,8,2\n"), digest("q r s"), 15), (None, 0, None, None, None, None, digest(""), digest(""), 0)]
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 1000])
def test_all_equal_words(spark, size):
    row = periodic_runs.collapse_runs(spark.createDataFrame([(1, "w " * size)], "doc_id long, text string")).first()
    assert ([tuple(r) for r in row.runs], row.text) == (([(0, size, 1)], "w") if size >= 6 else ([], " ".join("w" * size)))
