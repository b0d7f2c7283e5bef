"""Conversations as training text, with a mask of what the model learns to say.

A turn is written as ``### role: text</turn>``.  A fixed parser reads the
result back.  A text that the parser would not recover, because it holds control
strings of its own, is written with a backslash inside each of them; a text that
already has backslashes there gets one more, so every text is recovered exactly
and the others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEADER, END = "###", "</turn>"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Add a backslash inside every control string, also inside those that have some already."""
    return F.regexp_replace(F.regexp_replace(text, r"<(?=\\*/turn>)", r"<\\"), r"#(?=\\*#\\*#)", r"#\\")


def unescape(text: Column) -> Column:
    """Take one backslash out of every control string that has any."""
    return F.regexp_replace(F.regexp_replace(text, r"<\\(?=\\*/turn>)", "<"), r"#\\(?=\\*#\\*#)", "#")


def parse_text(written: Column) -> Column:
    """The text that a written turn stands for: it ends at the first control string."""
    return unescape(F.substring_index(F.substring_index(written, END, 1), HEADER, 1))


def render_text(text: Column) -> Column:
    """The text as it is if the parser recovers it, else escaped."""
    return F.when(parse_text(text) == text, text).otherwise(escape(text))


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, learnt) for each conversation of ``turns(conv_id, turn, role, text)``.

    ``learnt`` lists the (start, end) places of the assistant's texts in
    ``formatted``, in code points, end exclusive.  Null texts and roles are
    empty.  Turns with equal numbers follow in the order of role and text,
    turns without a number come last.
    Places are running sums over turns; only the finished pieces of a
    conversation are brought together in one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    rows = rows.withColumn("header", F.concat(F.lit(HEADER + " "), F.url_encode("role"), F.lit(": ")))
    rows = rows.withColumn("body", render_text(F.col("text")))
    rows = rows.withColumn("piece", F.concat("header", "body", F.lit(END + "\n")))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    rows = rows.withColumn("number", F.row_number().over(order))
    rows = rows.withColumn("stop", F.sum(F.length("piece").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    begin = F.col("stop") - F.length("piece") + F.length("header")
    span = F.when(F.col("role") == LEARNT_ROLE,
                  F.struct(begin.alias("start"), (begin + F.length("body")).alias("end")))
    pieces = F.array_sort(F.collect_list(F.struct("number", "piece")))
    return (rows.withColumn("span", span).groupBy("conv_id")
                .agg(F.array_join(F.transform(pieces, lambda p: p["piece"]), "").alias("formatted"),
                     F.array_sort(F.collect_list("span")).alias("learnt")))


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation: array<struct(role, text)>."""
    written = F.split(formatted, END + "\n")
    return F.transform(F.slice(written, 1, F.size(written) - 1), lambda turn: F.struct(
        F.url_decode(F.regexp_extract(turn, "^### ([^:]*): ", 1)).alias("role"),
        parse_text(F.substring(turn, F.instr(turn, ": ") + 2, F.length(turn))).alias("text")))


def learnt_text(formatted: Column, learnt: Column) -> Column:
    """All text under the mask, joined."""
    return F.array_join(F.transform(learnt, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def chat_report(turns: DataFrame) -> DataFrame:
    """What a reader recovers from the formatted conversations: turns, learnt text and sizes."""
    rows = format_chats(turns)
    rows = rows.select("conv_id", "formatted", parse_chat(F.col("formatted")).alias("turns"),
                       learnt_text(F.col("formatted"), F.col("learnt")).alias("said"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(listed, 256).alias("turns_sha256"), F.length("said").cast("long").alias("loss_chars"),
                       F.sha2("said", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
