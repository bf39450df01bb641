r"""Conversations as training text, proven to read back as what went in.

An assistant's turn is its text and ``</s>``; a user's is ``[INST] text [/INST]``, and one of any other role
``[INST role] text [/INST]``. A deterministic parser reads each written turn again. Where it doesn't
recover the same role and text, the text holds control strings, or something that looks like an escaped
one. These then get a backslash more, as in ``<\/s>``, which the parser takes away. All steps are column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: One turn. Texts are short of control strings, so that the first closing one ends the turn.
TURN = r"(?s)\[INST(?: [^\]]*)?\] .*? \[/INST\]|.*?</s>"
CONTROL = r"[\[<]/?(?:INST|s>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])(\\*/?(?:INST|s>))", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])\\(\\*/?(?:INST|s>))", "$1$2")


def write_turn(role: Column, text: Column) -> Column:
    head = F.when(role == "user", F.lit("[INST] ")).otherwise(F.concat(F.lit("[INST "), F.url_encode(role), F.lit("] ")))
    return F.when(role == "assistant", F.concat(text, F.lit("</s>"))).otherwise(F.concat(head, text, F.lit(" [/INST]")))


def parse_turns(formatted: Column) -> Column:
    """The turns of a written conversation, as an array of ``role`` and ``text``; a text that holds a control string is NULL."""
    def parse(turn: Column) -> Column:
        asked, close = turn.startswith("[INST"), F.instr(turn, F.lit("] "))
        role = F.when(~asked, F.lit("assistant")).when(close == 6, F.lit("user")).otherwise(F.url_decode(F.substring(turn, F.lit(7), close - 7)))
        text = F.when(asked, F.substring(turn, close + 2, F.length(turn) - close - 9)).otherwise(F.substring(turn, F.lit(1), F.length(turn) - 4))
        return F.struct(role.alias("role"), F.when(~text.rlike(CONTROL), unescape(text)).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), parse)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Write every conversation as one text, with the parts that a model learns to say.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. NULL roles and
    texts count as empty. Turns are written by ``turn``, NULL first; equal ones by role and text, and
    repeated rows each time. Rows without a ``conv_id`` are one conversation.

    Returns per conversation ``conv_id``, ``formatted``, ``loss_spans`` (``start`` and ``length`` of each
    assistant text, in bytes of UTF-8) and ``exact``, whether the parser recovers every turn, which holds
    for all. A conversation is one text, so it must fit in one row.
    """
    filled = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                          F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    plain = write_turn(F.col("role"), F.col("text"))
    recovered = F.coalesce(parse_turns(F.col("plain")) == F.array(F.struct("role", "text")), F.lit(False))
    written = F.when(recovered, F.col("plain")).otherwise(write_turn(F.col("role"), escape(F.col("text"))))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (filled.withColumn("plain", plain).withColumn("written", written).drop("plain")
              .withColumn("stop", F.sum(F.octet_length("written")).over(before)))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("stop", "role", "text", "written"))).alias("turns"))
    said = F.filter("turns", lambda t: t["role"] == "assistant")
    spans = F.transform(said, lambda t: F.struct((t["stop"] - F.octet_length(t["written"])).alias("start"), (F.octet_length(t["written"]) - 4).cast("long").alias("length")))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return (whole.select("conv_id", F.array_join("turns.written", "").alias("formatted"), spans.alias("loss_spans"), source.alias("source"))
            .select("conv_id", "formatted", "loss_spans", F.coalesce(parse_turns(F.col("formatted")) == F.col("source"), F.lit(False)).alias("exact")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All that a model learns to say, without escapes."""
    part = lambda s: F.decode(F.substring(formatted.cast("binary"), (s["start"] + 1).cast("int"), s["length"].cast("int")), "UTF-8")
    return F.array_join(F.transform(spans, lambda s: unescape(part(s))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Write all conversations, read them back, and return the size and digests of what was read."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = format_conversations(turns).withColumns({"turns": parse_turns(F.col("formatted")), "said": loss_text(F.col("formatted"), F.col("loss_spans"))})
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("said").cast("long").alias("loss_chars"), F.sha2("said", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "exact")
