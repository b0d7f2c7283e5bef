"""Interval (validity) join: attach the dimension version valid at an instant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version_condition(at: Column, valid_from: Column, valid_to: Column) -> Column:
    """``valid_from <= at < valid_to``; a null ``valid_to`` is unbounded."""
    return (valid_from <= at) & (valid_to.isNull() | (at < valid_to))


def join_valid_version(facts: DataFrame, versions: DataFrame, key: str, at: str,
                       valid_from: str = "valid_from", valid_to: str = "valid_to",
                       how: str = "inner") -> DataFrame:
    """Join each fact row to the version of ``key`` whose half-open range contains ``at``.

    The equality on ``key`` makes this a hash or sort-merge join; the range test
    is a residual filter, so no range or nested-loop join is planned.  Versions
    of one key must not overlap, otherwise a fact matches several versions.
    """
    f = facts.alias("f")
    v = versions.alias("v")
    cond = (F.col(f"f.{key}") == F.col(f"v.{key}")) & version_condition(
        F.col(f"f.{at}"), F.col(f"v.{valid_from}"), F.col(f"v.{valid_to}"))
    joined = f.join(v, cond, how)
    fact_cols = [F.col(f"f.{c}") for c in facts.columns]
    version_cols = [F.col(f"v.{c}") for c in versions.columns if c not in facts.columns]
    return joined.select(*fact_cols, *version_cols)
