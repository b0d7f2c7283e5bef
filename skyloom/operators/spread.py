"""Deals rows out by key to a number of tasks that follows the number of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

ROWS_PER_TASK = 500_000


def tasks_for(rows: int, df: DataFrame) -> int:
    """Tasks that ``rows`` rows need so that what one of them sorts or hashes doesn't grow with the table."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def spread(df: DataFrame, tasks: int | None, *keys: Column | str) -> DataFrame:
    """``df`` with equal ``keys`` in one of ``tasks`` partitions; unchanged when ``tasks`` is None.

    Left to itself, the planner joins small partitions until there is one for
    each core, so that each task works on a fixed share of the table.
    """
    return df if tasks is None else df.repartition(tasks, *keys)
