"""Raw documents to a mixed, tokenized training set, in five stages.

Every stage takes the documents that its predecessor kept and returns documents with the same
columns; the last one writes token files and returns what they hold. ``run`` stores the result of
each stage and reads it back, so that a lost executor costs at most one stage.

A document without an id gets one made from its text. Rows that repeat an id stand for one
document: they stay or go together, and equal ones are one row from the second stage on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.llm.decontamination import benchmark_passages
from premia.llm.files import run_folder, store
from premia.llm.mixing import mix_sources
from premia.llm.near_copies import near_copy_components
from premia.llm.quality_rules import judge_quality
from premia.llm.token_files import read_token_files, write_token_files


def with_ids(docs: DataFrame) -> DataFrame:
    """Name documents without an id by a hash of their text."""
    return docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 1)))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or a learnt quality rule."""
    docs = with_ids(docs)
    judged = judge_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.join(judged.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    docs = with_ids(docs)
    groups = store(near_copy_components(docs, size=5, percent=80), "near-copies")
    kept = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    repeated = groups.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    docs = with_ids(docs)
    found = benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    docs = with_ids(docs)
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    taken = copies.select("doc_id", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return docs.join(taken, docs["doc_id"] == taken["doc_id"]).select(docs["*"])


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write all token ids to binary files; one row per document, as read back."""
    folder = run_folder(spark, "corpus-tokens")
    files = write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    return read_token_files(files, folder)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
