"""Distributed prefix scans: running totals and global positions.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key in
one task, and a global ``row_number()`` puts every row of the table in one
task.  Both scans here split the order into buckets:

1. rows are grouped into (key, bucket) windows, each bounded by the bucket
   width, and scanned there;
2. per-(key, bucket) totals - one row per bucket - are scanned in bucket order
   to give each bucket its offset;
3. the offsets are joined back on (key, bucket).

So a key holding a third of all rows is scanned by many tasks, and only the
small table of bucket totals is ever ordered per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyloom.operators.frontier import cut

DEFAULT_BUCKET_WIDTH = 1 << 16
PLACE_BITS = 33


def running_total(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                  bucket_width: int = DEFAULT_BUCKET_WIDTH, low: str | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``keys`` with ``order`` <= this row's.

    ``low``, if named, is the lowest total that the key had before this row, its start at 0 included.

    ``order`` is an integral column, unique within a key; buckets are ranges of
    ``bucket_width`` consecutive ``order`` values.
    """
    keys = list(keys)
    b = F.floor(F.col(order) / F.lit(bucket_width))
    rows = df.withColumn("_bucket", b)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_local", F.sum(value).over(inner))
    lowest = [] if low is None else [F.min("_local").alias("_dip")]
    totals = rows.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_bt"), *lowest)
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_bt").over(before), F.lit(0))).drop("_bt")
    if low is not None:
        offsets = offsets.withColumn("_low", F.least(F.min(F.col("_off") + F.col("_dip")).over(before), F.lit(0)))
        rows = rows.withColumn("_dipped", F.min("_local").over(inner.rowsBetween(Window.unboundedPreceding, -1)))
    ran = rows.join(offsets.drop("_dip"), [*keys, "_bucket"]).withColumn(out, F.col("_off") + F.col("_local"))
    if low is not None:
        ran = ran.withColumn(low, F.least("_low", F.col("_off") + F.col("_dipped")))
    return ran.drop("_bucket", "_local", "_off", "_low", "_dipped")


def positions_by_number(df: DataFrame, order: Sequence[str], out: str,
                        bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``out`` = 1-based position of each row in the order ``order`` (first column integral).

    Ties on all order columns get consecutive positions in an arbitrary but
    fixed order.
    """
    order = list(order)
    rows = df.withColumn("_bucket", F.floor(F.col(order[0]) / F.lit(bucket_width)))
    return _positions(rows, order, out)


def positions_by_text(df: DataFrame, text: str, out: str) -> DataFrame:
    """(out, text) with ``out`` = 1-based position of each row in ascending code-point order of ``text``.

    Spark deals the rows out by ranges of (text, number in the input), with bounds
    from a sample, so neither a common beginning nor one text that makes up much
    of the table ends up in one task.  A row's place in its range is its place in
    the sorted partition; one row for each partition gives the ranges their start.
    """
    numbered = df.select(text, F.monotonically_increasing_id().alias("_number"))
    # the upper bits of the new number are the partition, the lower ones the place in it
    placed = cut(numbered.repartitionByRange(text, "_number").sortWithinPartitions(text, "_number")
                         .select(text, F.monotonically_increasing_id().alias("_at")))
    part = F.shiftright("_at", PLACE_BITS).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
                    .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    place = F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
                  .select((F.col("_start") + place + 1).alias(out), text))


def positions_in_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out`` = 1-based position of each row among those with equal, non-null ``keys``, in the order ``order``.

    Rows are dealt out by ranges of (keys, order), so a group of any size is
    counted by many tasks.  At most one group of a range has begun in an earlier
    one; the table of such beginnings is therefore smaller than the number of ranges.
    """
    dealt = cut(df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()))
    place = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(*order))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    begun = (dealt.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n"))
                  .select(*keys, "_range", F.sum("_n").over(before).alias("_earlier")).where("_earlier is not null"))
    return (dealt.withColumn("_place", place).join(F.broadcast(begun), [*keys, "_range"], "left")
                 .select(*df.columns, (F.coalesce("_earlier", F.lit(0)) + F.col("_place")).cast("long").alias(out)))


def _positions(rows: DataFrame, order: list[str], out: str) -> DataFrame:
    inner = Window.partitionBy("_bucket").orderBy(*order)
    rows = rows.withColumn("_local", F.row_number().over(inner))
    totals = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_bt"))
    # one row per bucket reaches this window
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_bt").over(before), F.lit(0))).drop("_bt")
    return (rows.join(offsets, "_bucket")
                .withColumn(out, (F.col("_off") + F.col("_local")).cast("long"))
                .drop("_bucket", "_local", "_off"))


def floor_div(a: Column, b: Column) -> Column:
    """Integer floor division (rounds toward minus infinity), exact for all longs; null when ``b`` is 0."""
    return F.call_function("div", a - F.pmod(a, F.nullif(b, F.lit(0))), F.nullif(b, F.lit(0)))
