"""Iterative graph loops on DataFrames: breadth-first levels, all paths of a graph, and checkpoints.

Each round is a distributed join of the frontier with the edge table followed
by an anti join against everything already visited, so a node is expanded at
most once however many cycles reach it.  Lineage is cut every round with a
reliable checkpoint in the session's checkpoint folder, so a lost executor
recomputes one round, not the whole loop.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder (``spark.checkpoint.dir``), registered with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for this run's intermediate tables, inside the session's checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/skyloom-work/{name}-{uuid.uuid4().hex}"


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint and return it with a fresh lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``cut(df)`` and its row count, observed while the checkpoint is written (no second job).

    A retried task can only add to the count, never turn a non-empty result
    into zero, so the count is safe for loop exit tests.
    """
    seen = Observation()
    out = cut(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return out, int(seen.get["rows"])


def grow(start: DataFrame, follow: Callable[[DataFrame], DataFrame], level: str, first: int = 0,
         consolidate_every: int = 16) -> DataFrame:
    """The rows of ``start`` and all that ``follow`` finds from them, each once, with the round that found it.

    ``follow`` gives the rows one step from a frontier.  ``level`` is ``first`` for
    the rows of ``start``.  Each round checkpoints only its new rows, so every row
    is written once; the visited set is the union of the level checkpoints, folded
    into one checkpoint every ``consolidate_every`` rounds to keep the plan short.
    It is merged with the new rows: a broadcast would send all of it through the
    driver in each round.
    """
    frontier = visited = cut(start.distinct().withColumn(level, F.lit(first)))
    for reached in count(first + 1):
        step, found = cut_counted(follow(frontier).distinct().join(visited.hint("merge"), start.columns, "left_anti")
                                                  .withColumn(level, F.lit(reached)))
        if found == 0:
            return visited
        visited = visited.unionByName(step)
        if (reached - first) % consolidate_every == 0:
            visited = cut(visited)
        frontier = step


def bfs_levels(edges: DataFrame, roots: DataFrame, src: str = "src", dst: str = "dst",
               node: str = "node", depth: str = "depth",
               consolidate_every: int = 16) -> DataFrame:
    """Every node reachable from ``roots`` with its fewest-hop depth (roots at 0).

    ``edges(src, dst)`` may contain repeats and cycles; ``roots(node)`` may
    name nodes without edges.
    """
    e = cut(edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d")).distinct()).hint("merge")
    return grow(roots.select(node),
                lambda frontier: frontier.join(e, frontier[node] == e["_s"]).select(F.col("_d").alias(node)),
                depth, consolidate_every=consolidate_every)


def closure(edges: DataFrame, src: str, dst: str, steps: str) -> DataFrame:
    """Every (src, dst) joined by a path of edges, with its fewest ``steps``; a node on a cycle reaches itself."""
    e = cut(edges.select(F.col(src), F.col(dst)).distinct())
    onward = e.select(F.col(src).alias("_s"), F.col(dst).alias("_d")).hint("merge")
    return grow(e, lambda frontier: frontier.join(onward, frontier[dst] == onward["_s"])
                                            .select(src, F.col("_d").alias(dst)), steps, first=1)
