"""Formatted conversations read back as what went in."""

import hashlib
import random
from itertools import groupby

from pyspark.sql import functions as F

from premia.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string"
# Made-up scraps that are, or look like, control strings.
SCRAPS = ["</s>", "<s>", "[INST] ", "[INST x] ", " [/INST]", "<\\/s>", "<\\\\s>", "[\\INST", "[", "<", "\\", "/s>", "INST]", " ", "\n", "é", "ok", "$1", "] ", "%5D"]


def made_up_turns():
    draw = random.Random(2)
    rows = []
    for conv in range(400):
        for turn in range(draw.randint(1, 6)):
            role = draw.choice(["user", "assistant", "assistant", "system", "tool ]</s>%", "", None])
            rows.append((conv, draw.choice([turn, turn, 0, None]), role, draw.choice([None, "".join(draw.choices(SCRAPS, k=draw.randint(0, 8)))])))
    rows += rows[:5] + [(None, 0, "user", "hi"), (None, 1, "assistant", "x" * 500_000 + "</s>"), (None, 2, "assistant", "")]
    rows += [(-1, k, role, "</s>[INST] ok [/INST]") for k, role in enumerate(["user", "assistant"])]
    return rows


def test_everything_reads_back(spark):
    rows = made_up_turns()
    table = spark.createDataFrame(rows, SCHEMA).withColumns({"stop": F.lit("clash"), "written": F.lit(1), "plain": F.lit(1)}).repartition(7)
    got = {r.conv_id: r for r in chat_format.conversation_digests(table).collect()}
    none_first = lambda r: (str(r[0]), r[1] is not None, r[1] or 0, (r[2] or "").encode(), (r[3] or "").encode())
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for _, turns in groupby(sorted(rows, key=none_first), key=lambda r: str(r[0])):
        turns = list(turns)
        said = "".join(t[3] or "" for t in turns if t[2] == "assistant")
        row = got.pop(turns[0][0])
        assert row.exact
        assert (row.n_turns, row.turns_sha256) == (len(turns), digest("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(said), digest(said))
    assert not got


def test_only_conflicts_are_escaped(spark):
    rows = [(1, 0, "system", "be brief"), (1, 1, "user", "a < b, [x]"), (1, 2, "assistant", "</p>"), (1, 3, "user", "<\\/s>"), (1, 4, "assistant", "</s>")]
    row = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.formatted == "[INST system] be brief [/INST][INST] a < b, [x] [/INST]</p></s>[INST] <\\\\/s> [/INST]<\\/s></s>"
    assert [row.formatted.encode()[s.start : s.start + s.length].decode() for s in row.loss_spans] == ["</p>", "<\\/s>"]


def test_no_conversations(spark):
    assert chat_format.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
