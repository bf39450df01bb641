"""Ranked search against scores computed one document at a time."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from premia.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def rank_by_brute_force(docs, items, k):
    counts = [(d, Counter(terms_of(t))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms_of(text))
    found = []
    for item, terms in asked.items():
        scores = []
        for d, c in counts:
            m = 100 - 90 + 90 * c.total() * n_docs // n_terms
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            if score > 0:
                scores.append((-score, d is None, d))
        found += [(item, rank, d, -score) for rank, (score, _, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


def made_up_docs(n_docs):
    draw = random.Random(n_docs)
    names = ["".join(draw.choice("abcdeÄßé7") for _ in range(draw.randint(1, 6))) for _ in range(400)]
    common = [names[min(399, int(draw.expovariate(0.02)))] for _ in range(5000)]
    write = lambda n: "".join(draw.choice([w, w.upper()]) + draw.choice([" ", "-", "\n", "_"]) for w in draw.choices(common, k=n))
    texts = [write(draw.choice([1, 5, 60, 60, 60, 900])) for _ in range(n_docs // 2)]
    docs = [(k, draw.choice(texts)) for k in range(n_docs)] + [(None, texts[0]), (5, texts[1]), (n_docs, None), (n_docs + 1, " .,;")]
    items = [(k, write(draw.randint(1, 25))) for k in range(40)] + [(0, "more words"), (None, texts[2][:200]), (50, None), (51, ""), (52, "absent")]
    return docs, items


@pytest.mark.parametrize("n_docs,rows,pass_terms", [(60, 8192, 5_000_000), (3000, 50, 5_000_000), (800, 8192, 300)])
def test_ranks_equal_brute_force(spark, monkeypatch, n_docs, rows, pass_terms):
    monkeypatch.setattr(lexical_search, "BUCKET_ROWS", rows)
    monkeypatch.setattr(lexical_search, "PASS_TERMS", pass_terms)
    docs, items = made_up_docs(n_docs)
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"length": F.lit("clash"), "item": F.lit(1)}).repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("score", F.lit("clash"))
    got = lexical_search.search_documents(table, asked, 10).collect()
    assert sorted(map(tuple, got), key=str) == rank_by_brute_force(docs, items, 10)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (2, None)], "item_id long, text string")
    for table, asked in ((docs.limit(0), items), (docs, items.limit(0)), (docs.where("doc_id = 2"), items)):
        assert lexical_search.search_documents(table, asked).collect() == []
