"""Result tables stored as Parquet: written whole or part by part, and looked over afterwards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def store(df: DataFrame, path: str, parts: Sequence[str] = ()) -> DataFrame:
    """Write a result to ``path`` and return it as stored.

    Without ``parts`` the whole table is replaced.  With them, columns that divide
    the table, only the parts that ``df`` has rows for are replaced: a run that is
    repeated, or runs twice at the same time, leaves one set of rows in each.
    """
    writer = df.write.mode("overwrite")
    if parts:
        writer = writer.partitionBy(*parts).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def preview(table: DataFrame, order: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows of a table in the order of some columns; rows equal in these follow by the others."""
    return table.orderBy(*order, *(c for c in table.columns if c not in order)).limit(n)
