"""Token counts and token files against the tokenizers library; boundary codes as a round trip."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from premia.llm import token_counts, token_files
from premia.llm.elias_fano import EliasFano

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts with everything that the cut pattern treats apart.
ODD = ["", None, " ", "\n\n x", "don't we'll they've ''s 's", "a" * 3000, "<|endoftext|>", "a<|endoftext|> b", "x'", "'re", "ñ  —’é漢 12"]


def reference(texts):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(PATH).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def texts():
    draw = random.Random(5)
    return ODD + ["".join(draw.choice("aabcdeth's'tre'llvm  \n\t!?.12é漢ñ—") for _ in range(draw.randint(0, 60))) for _ in range(2000)]


def test_counts_equal_the_library():
    assert token_counts.text_token_counts(pa.array(texts()), PATH).tolist() == [len(x) for x in reference(texts())]


def test_null_after_long_texts(spark):
    docs = spark.createDataFrame([("a " * 2_500_000,), ("b",), (None,), ("é",)], "text string").coalesce(1)
    got = token_counts.count_tokens(docs, PATH).select("n_bytes", F.col("n_tokens") > 0).collect()
    assert [tuple(r) for r in got] == [(5_000_000, True), (1, True), (0, False), (2, True)]


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [0, 1, 2, 900, 10**12], list(range(7, 5000, 3))])
def test_boundary_codes(values):
    code = EliasFano.from_bytes(EliasFano.encode(np.array(values, dtype=np.int64)).to_bytes())
    assert code.values().tolist() == values
    assert [code[i] for i in range(len(values))] == values


def test_files_hold_every_row(spark, tmp_path):
    rows = [(i, t, "extra") for i, t in enumerate(texts()[:200])] + [(3, "again", "extra"), (None, "no id", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    files = token_files.write_token_files(docs, PATH, str(tmp_path))
    got = sorted(map(tuple, token_files.read_token_files(files, str(tmp_path)).collect()), key=lambda r: r[1])
    want = {(d, zlib.crc32(np.array([*ids, 2], "<u4").tobytes())) for (d, _, _), ids in zip(rows, reference([r[1] for r in rows]))}
    assert {(r[0], r[3]) for r in got} == want and len(got) == len(rows)
    assert [r[1] for r in got] == np.cumsum([0, *(r[2] for r in got)])[:-1].tolist()
    # Single documents are found without reading the others.
    for file in files.collect():
        for place in (0, file.n_docs // 2, file.n_docs - 1):
            ids = token_files.read_document(str(tmp_path), file.file, place)
            _, start, n_tokens, checksum = [r for r in got if r[1] >= file.ids_before][place]
            assert (len(ids), zlib.crc32(ids.tobytes())) == (n_tokens, checksum)
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), PATH, str(tmp_path)), str(tmp_path)).count() == 0
