"""Exact grouped median that spills instead of holding a group in memory.

``percentile`` keeps every distinct value of a group in one in-memory map.  A
hot group (one flight holding a large share of all sales) would then have to
fit in a single executor.  Here the work is:

1. count rows per (group, value) - a partial aggregation, combined map-side;
2. one window per group, ordered by value, giving cumulative counts; the
   window sort spills to disk and only sees *distinct* values;
3. pick the values at the two middle ranks and interpolate.

The result stays in decimal arithmetic, so a median of two cents values is
exact (e.g. 1.005) and rounding it later is exact half-up rounding.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyloom.operators.spread import spread


def median_by(df: DataFrame, keys: Sequence[str], value: str, out: str = "median",
              partial: Sequence[Column] = (), final: Sequence[Column] = (),
              count_out: str = "n", distinct_by: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """Per ``keys``: the continuous (interpolated) median of ``value`` and its count.

    Rows with a null ``value`` are ignored.  ``partial`` are aggregate columns
    evaluated per (keys, value); ``final`` are aggregate columns over those
    partial columns per ``keys`` (for example ``min`` of a partial ``min``).
    Also available to ``final``: ``_c`` (rows per value) and ``value``.

    ``distinct_by`` names further columns that identify a row: rows equal in
    keys, value and those columns count once.  Repeats are dropped on the whole
    row, so that rows of one much repeated value are spread over all tasks and
    already counted there before they meet.

    ``tasks`` is the number of tasks that share the rows, and then the counts;
    without it the planner decides.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull())
    if distinct_by:
        rows = spread(rows.select(*keys, value, *distinct_by), tasks, *keys, value, *distinct_by).distinct()
    counted = (rows.groupBy(*keys, value)
                 .agg(F.count(F.lit(1)).alias("_c"), *partial))
    w = Window.partitionBy(*keys).orderBy(value)
    ranked = (spread(counted, tasks, *keys)
              .withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("_n", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    # 0-based ranks of the two middle values: floor and ceil of (n - 1) / 2.
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.ceil((F.col("_n") - 1) / 2)
    first_rank = F.col("_cum") - F.col("_c")

    def at_rank(r: Column) -> Column:
        return F.max(F.when((first_rank <= r) & (r < F.col("_cum")), F.col(value)))

    return (ranked.groupBy(*keys)
                  .agg(F.sum("_c").alias(count_out),
                       ((at_rank(lo) + at_rank(hi)) * F.lit(Decimal("0.5"))).alias(out),
                       *final))


def approx_median_by(df: DataFrame, keys: Sequence[str], value: str, out: str = "approx_median",
                     accuracy: int = 10000, aggs: Sequence[Column] = ()) -> DataFrame:
    """Per ``keys``: an approximate median with rank error at most ``n / accuracy``.

    Uses mergeable quantile summaries, so hot groups are reduced map-side and
    no group is ever sorted in one task.
    """
    return (df.where(F.col(value).isNotNull())
              .groupBy(*keys)
              .agg(F.percentile_approx(F.col(value).cast("double"), 0.5, accuracy).alias(out), *aggs))
