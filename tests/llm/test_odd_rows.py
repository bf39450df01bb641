"""Every corpus operator, and the whole pipeline, on odd made-up rows.

The rows have NULLs in each column, repeated rows, empty and very long texts, and extra columns
whose names the operators use themselves.
"""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from premia.llm import decontamination, mixing, near_copies, pseudonyms, quality_rules, rule_ensemble, token_counts, url_rules, warc

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
CLASHING = ["size", "copies", "kept", "label", "score", "block", "n_tokens", "n_replaced", "component_id", "stratum", "_copies"]


def prose(seed, n_words=80):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(3, 8))) for _ in range(n_words))


ROWS = [
    (1, prose(1), "en", "a"),
    (1, prose(1), "en", "a"),
    (2, prose(2), None, "a"),
    (None, prose(3), "en", None),
    (None, prose(4), "en", "a"),
    (3, None, "en", "b"),
    (4, "", None, None),
    (5, prose(5, 60_000), "de", "b"),
    (6, prose(2) + " more", "en", "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    return table.withColumns({name: F.lit("extra") for name in CLASHING})


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (2, None), (None, 0), (6, 0)], "doc_id long, quality int")


def test_quality_rules(docs, labels):
    for known in (labels, labels.limit(0)):
        got = quality_rules.judge_quality(docs, known).collect()
        assert sorted((r.n_words, r.kept) for r in got) == [(0, False), (0, False), *[(80, True)] * 5, (81, True), (60_000, True)]
    assert quality_rules.judge_quality(docs.limit(0), labels).count() == 0


def test_quality_scores(docs, labels):
    for known in (labels, labels.limit(0)):
        got = rule_ensemble.score_quality(docs, known).collect()
        assert len(got) == len(ROWS) and all(0 <= r.score <= 1 for r in got)
    assert rule_ensemble.score_quality(docs.limit(0), labels).count() == 0


def test_near_copies(docs):
    got = near_copies.near_copy_components(docs).collect()
    want = [(1, 1), (1, 1), (2, 2), (None, None), (None, None), (3, 3), (4, 4), (5, 5), (6, 2)]
    assert sorted(((r.doc_id, r.component_id) for r in got), key=str) == sorted(want, key=str)


def test_benchmark_passages(spark, docs):
    items = spark.createDataFrame([(1, prose(3)), (1, prose(3)), (None, prose(1)), (2, None), (3, "")], "item_id long, text string")
    found = decontamination.benchmark_passages(docs, items.withColumn("n_words", F.lit("extra"))).collect()
    assert {(r.doc_id, r.n_equal) for r in found} == {(None, 80), (1, 80)}
    assert decontamination.benchmark_passages(docs.limit(0), items).count() == 0


def test_source_mix(docs):
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(ROWS) and all(r.taken == r.copies * r.size and 0 <= r.copies <= 3 for r in got)
    assert {r.source for r in got} == {"a", "b", None}


def test_token_counts_and_pseudonyms(docs):
    counted = token_counts.count_tokens(docs, TOKENIZER).collect()
    assert len(counted) == len(ROWS) and all((r.n_tokens == 0) == (not r.text) for r in counted)
    hidden = pseudonyms.hide_personal_data(docs, "k").select("text", "n_replaced").collect()
    assert sorted((tuple(r) for r in hidden), key=str) == sorted(((t, 0) for _, t, _, _ in ROWS), key=str)
    assert token_counts.count_tokens(docs.limit(0), TOKENIZER).count() == pseudonyms.hide_personal_data(docs.limit(0), "k").count() == 0


def test_pages(spark, tmp_path):
    rows = [(1, "http://a.org/", "x"), (1, "http://a.org/", "x"), (None, "http://a.org/", "x"), (2, None, None), (3, "", "y" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumns({"host": F.lit("e"), "rule": F.lit("e")})
    assert url_rules.judge_urls(pages).count() == len(rows) and url_rules.judge_urls(pages.limit(0)).count() == 0
    for name, table in (("all", pages), ("none", pages.limit(0))):
        folder = str(tmp_path / name)
        got = warc.read_captures(warc.write_index(warc.write_warc(table, folder), folder), folder).collect()
        assert sorted(r.payload_bytes for r in got) == ([0, 1, 1, 1, 3_000_000] if name == "all" else [])


def test_pipeline_keeps_clean_documents(spark, docs, labels, tmp_path):
    benchmark = spark.createDataFrame([(1, prose(4)), (2, None)], "item_id long, text string")
    for name, table in {"documents": docs, "labels": labels, "benchmark": benchmark}.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted([prose(1), prose(2), prose(3), prose(5, 60_000)])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
    # The mix never takes a row more than three times, repeated ids included.
    mixed = corpus_pipeline.mix_to_weights(spark, docs, str(tmp_path))
    assert mixed.where("doc_id = 1").count() <= 6
