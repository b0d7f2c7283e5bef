"""Places of pattern matches in texts, as columns of spans.

The work on a text grows in proportion to its length and its number of matches,
so a single very long text or one full of matches does not hold up a task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN = "struct<start: int, end: int, value: string>"
BLOCK = 64
CHUNK_BITS = 8  # texts are cut into chunks of 2 ** 8 code points


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def scan(items: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """Array of ``out`` for each item in turn, where ``step(at, item)`` gives struct(at, out) and ``at`` starts with 0.

    ``kind`` is the type of ``out``.  A fold copies what it has gathered at every
    step, so a first pass finds the place where each block of items begins and a
    second one gathers the results block by block.
    """
    none = F.array().cast(f"array<{kind}>")

    def whole(given: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.size(given) - 1, F.lit(BLOCK))

        def block(first: Column) -> Column:
            return F.sequence(first, F.least(first + BLOCK, F.size(given)) - 1)

        begins = F.aggregate(firsts, F.array(F.lit(0)), lambda begins, first: F.array_append(begins, F.aggregate(
            block(first), F.element_at(begins, -1), lambda at, i: step(at, F.get(given, i))["at"])))

        def gathered(first: Column, at: Column) -> Column:
            return F.aggregate(
                block(first), F.struct(at.alias("at"), none.alias("out")),
                lambda s, i: let(step(s["at"], F.get(given, i)), lambda r: F.struct(
                    r["at"].alias("at"), F.array_append(s["out"], r["out"]).alias("out"))), lambda s: s["out"])

        return F.when(F.size(given) > 0, let(begins, lambda at: F.flatten(F.transform(
            firsts, lambda first, j: gathered(first, F.get(at, j)))))).otherwise(none)

    return let(items, whole)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost, non-overlapping matches as array<struct(start, end, value)>, in code points, end exclusive.

    The text between the matches and the matches themselves alternate, so their
    lengths add up to the places.  Empty matches are not supported.
    """
    def placed(at: Column, m: Column) -> Column:
        start = at + F.length(m["gap"])
        end = start + F.length(m["value"])
        return F.struct(end.alias("at"), F.struct(start.alias("start"), end.alias("end"), m["value"].alias("value"))
                        .alias("out"))

    pairs = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.arrays_zip(
        found.alias("value"), F.slice(F.split(text, pattern), F.lit(1), F.size(found)).alias("gap")))
    return F.when(F.regexp_like(text, F.lit(pattern)), scan(pairs, placed, SPAN)).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def chunks(text: Column) -> Column:
    """The text in pieces of equal length, for ``piece``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << CHUNK_BITS}}}"), F.lit(0))


def piece(chunked: Column, start: Column, end: Column) -> Column:
    """The part of a text from ``start`` to ``end``, found without walking through what stands before it."""
    first = F.shiftright(start, CHUNK_BITS)
    around = F.slice(chunked, first + 1, F.shiftright(end - 1, CHUNK_BITS) - first + 1)
    return F.substring(F.array_join(around, ""), start - F.shiftleft(first, CHUNK_BITS) + 1, end - start)


def uncovered(spans: DataFrame, sure: Column) -> DataFrame:
    """The rows of ``spans(row, start, end, ...)`` that are sure or overlap no sure span of the same text.

    In one pass over a text's spans, with sure ones at their start and others at
    their end, a span is free if no sure one so far reaches beyond its start.
    """
    point = F.when(sure, F.col("start")).otherwise(F.col("end"))
    so_far = Window.partitionBy("row").orderBy(point, sure).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (spans.withColumn("_reach", F.max(F.when(sure, F.col("end"))).over(so_far))
                 .where(sure | F.coalesce(F.col("_reach") <= F.col("start"), F.lit(True))).drop("_reach"))


def labelled(spans: Column, kind: str, rank: int) -> Column:
    """The spans with the name of their kind and its place among the kinds."""
    return F.transform(spans, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"],
                                                 F.lit(kind).alias("kind")))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def row_key(text: Column) -> Column:
    """Together with the doc_id, tells rows apart up to exact repeats, which have the same spans."""
    return F.xxhash64(text)
