"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in at most three bits.

Fingerprints that differ in few bits must agree in one of any four blocks of
bits.  Every distinct fingerprint is dealt to one group for each way to pick
such a block twice in a row (28 agreeing bits), so near fingerprints meet in a
group.  Groups above ``GROUP_LIMIT`` are counted, not gathered, and dealt again
by a further block until they are small, which loses no pair.

Inside the groups a hierarchical index finds the pairs: fingerprints are sorted
by their rank in the Gray order, so neighbours differ in few bits; the bits on
which a run of neighbours agrees are factored out into an upper node; a search
adds up the differences on the way down and drops a whole node once they exceed
the limit.  A group gives a spanning set of links, not all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom._shipping import ship_by_value
from skyloom.llm.spans import row_key
from skyloom.operators.components import connected_components
from skyloom.operators.frontier import cut, cut_counted
from skyloom.sources.tables import read_table

ship_by_value(__name__)

SHINGLE_WORDS = 3
MAX_BITS = 3
GROUP_LIMIT = 4096
FAN_OUT = 8
SEED = 42


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number; texts without words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    counts, total = np.zeros(64, np.int64), max(1, len(words) - size + 1)
    for at in range(0, total, 1 << 15):
        part = words[at:at + (1 << 15) + size - 1]
        runs = zip(*(part[i:] for i in range(size))) if len(words) >= size else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<i8")[0])


def simhash(text: str | Column = "text", size: int = SHINGLE_WORDS) -> Column:
    """Column with the fingerprint of every whole text (null: as empty)."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, size) for t in texts], dtype="int64")

    return of(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def narrower(mask: int, max_bits: int = MAX_BITS) -> list[int]:
    """Masks that add one block of the free bits each; values within ``max_bits`` agree under one of them."""
    free = [b for b in range(64) if not mask >> b & 1]
    blocks = [free[i::max_bits + 1] for i in range(max_bits + 1)]
    return [mask | sum(1 << b for b in block) for block in blocks if block]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """(a, b) links between the distinct values of ``prints(fp)`` that connect all values within ``max_bits``.

    ``group_limit`` is at least ``2 ** max_bits``, so a larger group always has enough free bits to be dealt again.
    """
    group_limit = max(group_limit, 2 ** max_bits)
    masks = [m for first in narrower(0, max_bits) for m in narrower(first, max_bits)]
    dealt = _dealt(prints.select("fp", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask")))
    deeper = F.udf(lambda mask: [_signed(m) for m in narrower(mask % (1 << 64), max_bits)], "array<long>")
    found = []
    while True:
        crowded, n_crowded = cut_counted(dealt.groupBy("mask", "shared").count()
                                              .where(F.col("count") > group_limit).select("mask", "shared"))
        if not n_crowded:
            found.append(_linked(dealt, max_bits))
            return reduce(DataFrame.unionByName, found).distinct()
        found.append(_linked(dealt.join(crowded, ["mask", "shared"], "left_anti"), max_bits))
        again = dealt.join(crowded, ["mask", "shared"], "left_semi")
        dealt = cut(_dealt(again.select("fp", F.explode(deeper("mask")).alias("mask"))))


def _dealt(rows: DataFrame) -> DataFrame:
    """``rows(fp, mask)`` with the bits that decide the group under the mask."""
    return rows.withColumn("shared", F.col("fp").bitwiseAND(F.col("mask")))


def _linked(dealt: DataFrame, max_bits: int) -> DataFrame:
    """Links within the groups of ``dealt``; a fingerprint alone in its group has no partner there."""
    groups = dealt.groupBy("mask", "shared").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column("fps")
            a, b = linked_pairs(fps.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64),
                                fps.value_lengths().to_numpy(zero_copy_only=False), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return groups.select("fps").mapInArrow(search, "a long, b long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the reflected Gray code."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked_pairs(values: np.ndarray, sizes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near values within each of the consecutive groups of ``sizes``."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    values = values[np.lexsort((gray_rank(values), group))]
    levels = _levels(values, group)
    root = np.arange(len(values))
    width = np.cumsum(sizes[group])
    for block in np.split(np.arange(len(values)), np.flatnonzero(np.diff(width // 2_000_000)) + 1):
        root = _merged(root, *_search(values, group, levels, block, max_bits))
    moved = root != np.arange(len(values))
    return values[moved], values[root[moved]]


def _levels(values: np.ndarray, group: np.ndarray) -> list[tuple]:
    """Nodes from the leaves up to one root a group: (shared mask, shared bits, first child, end of children)."""
    mask, bits, owner = np.full(len(values), ~np.uint64(0)), values, group
    levels = [(mask, bits, None, None)]
    while len(owner) and (len(levels) == 1 or len(owner) > len(np.unique(owner))):
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        first = np.flatnonzero(place % FAN_OUT == 0)
        every, some = np.bitwise_and.reduceat(bits, first), np.bitwise_or.reduceat(bits, first)
        mask = np.bitwise_and.reduceat(mask, first) & ~(every ^ some)
        bits, owner = every & mask, owner[first]
        levels.append((mask, bits, first, np.append(first[1:], len(place))))
    return levels


def _search(values: np.ndarray, group: np.ndarray, levels: list[tuple], asked: np.ndarray,
            max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asked position, later position) within ``max_bits``, found from the roots down."""
    if not len(asked):
        return asked, asked
    mask, bits, _, _ = levels[-1]
    node = group[asked]
    apart = np.bitwise_count((values[asked] ^ bits[node]) & mask[node]).astype(np.int64)
    for above, below in zip(levels[:0:-1], levels[-2::-1]):
        near = apart <= max_bits
        asked, node, apart = asked[near], node[near], apart[near]
        count = above[3][node] - above[2][node]
        child = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(above[2][node], count)
        asked, node, apart = (np.repeat(x, count) for x in (asked, node, apart))
        fresh = below[0][child] & ~above[0][node]
        apart = apart + np.bitwise_count((values[asked] ^ below[1][child]) & fresh)
        node = child
    near = (apart <= max_bits) & (asked < node)
    return asked[near], node[near]


def _merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after joining a[i] with b[i]: the smallest position of each connected set."""
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = np.minimum(new, new[root])
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _rooted(prints: DataFrame, first: Column, max_bits: int = MAX_BITS, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """(fp, _first, _root) for every distinct fingerprint of ``prints``.

    ``_first`` is the aggregate ``first`` over its rows; ``_root`` is a
    fingerprint that stands for all those near it.
    """
    firsts = cut(prints.groupBy("fp").agg(first.alias("_first")))
    found = connected_components(near_links(firsts.select("fp"), max_bits, group_limit), "a", "b", "fp", "_root")
    return firsts.join(found, "fp", "left").withColumn("_root", F.coalesce("_root", "fp"))


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          group_limit: int = GROUP_LIMIT) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id that near fingerprints reach.  Null
    and empty texts have fingerprint 0 and are linked like any other.  A row
    without an id keeps its fingerprint and takes its group's component.
    """
    prints = cut(docs.select("doc_id", simhash(docs["text"], size).alias("fp")))
    rooted = _rooted(prints, F.min("doc_id"), max_bits, group_limit)
    lowest = rooted.groupBy("_root").agg(F.min("_first").alias("component_id"))
    return (prints.join(rooted.join(lowest, "_root").select("fp", "component_id"), "fp")
                  .select("doc_id", "fp", "component_id"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id; repeats of that row go as well.

    Rows are told apart by id and text, so different texts under one id are
    judged each by itself.  A row without an id is kept when no row of its group
    has one.
    """
    key = row_key(F.coalesce("text", F.lit("")))
    prints = docs.select("doc_id", key.alias("_key"), simhash(docs["text"]).alias("fp"))
    lowest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key"))
    kept = (_rooted(prints, lowest).groupBy("_root").agg(F.min("_first").alias("row"))
            .select(F.col("row.doc_id").alias("_kept_id"), F.col("row._key").alias("_kept_key")))
    same = F.col("_key").eqNullSafe(F.col("_kept_key")) & F.col("doc_id").eqNullSafe(F.col("_kept_id"))
    return (docs.withColumn("_key", key).join(kept, same, "left_semi")
                .dropDuplicates(["doc_id", "_key"]).select(docs.columns))
