"""Warehouse feed and text jobs: reference SQL and hand cases."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyloom.plans import text


T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
SCHEMA = "move_id long, factory string, ware string, amount long, moved_at timestamp"


def _moves(spark, rows):
    return spark.createDataFrame([(i, f, w, a, T0) for i, f, w, a in rows], SCHEMA)


def test_running_total_spans_buckets(spark):
    from skyloom.operators.scan import running_total
    df = spark.createDataFrame([(i, "k", 1) for i in range(1, 50)], "seq long, key string, v long")
    out = running_total(df, ["key"], "seq", "v", "total", bucket_width=4)
    assert sorted((r.seq, r.total) for r in out.collect()) == [(i, i) for i in range(1, 50)]


def test_chunks_hand_cases(spark):
    lines = spark.createDataFrame([("x" * 161,), ("",), ("1",), ("3",), ("2",), ("   ",), ("a\r",)], "line string")
    out = text.sorted_pieces(text.pieces(lines)).orderBy("rank").collect()
    assert [len(r.piece) for r in out if r.piece.startswith("x")] == [1, 80, 80]
    assert [r.rank for r in out] == list(range(1, 9))
    assert [r.piece for r in out][:4] == ["   ", "1", "2", "3"]


def test_positions_with_a_common_beginning_and_a_common_text(spark):
    rng = random.Random(4)
    texts = ["same line"] * 20_000 + [f"same beginning {rng.randrange(10**6)}" for _ in range(15_000)] + ["\U0001F600", "\uffee", ""]
    rng.shuffle(texts)
    df = spark.createDataFrame([(t,) for t in texts], "piece string").repartition(7)
    out = text.sorted_pieces(df)
    assert [tuple(r) for r in out.orderBy("rank").collect()] == list(enumerate(sorted(texts), 1))
    placed = df.withColumn("n", F.monotonically_increasing_id()).repartitionByRange(8, "piece", "n")
    sizes = [r["count"] for r in placed.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < len(texts) / 4
    assert text.sorted_pieces(df.where("false")).count() == 0
