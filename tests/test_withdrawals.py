"""Withdrawals from a stock that never falls below zero, against a replay of the feed row by row."""

from __future__ import annotations

import os

import pytest

from skyloom.operators.scan import running_total


def replayed(rows):
    stock, out = {}, set()
    for r in sorted({tuple(r) for r in rows if r.amount is not None}):
        move_id, factory, ware, amount, _ = r
        have = stock.get((factory, ware), 0)
        taken = min(have, -amount)
        stock[factory, ware] = have + amount if amount >= 0 else have - taken
        if amount < 0:
            out.add((move_id, factory, ware, -amount, taken, -amount - taken, have - taken))
    return out


def test_low_carries_over_buckets(spark):
    # a made-up feed cut into buckets of two rows
    amounts = [6, -4, -5, 3, -1, -9, 2, -2, 5]
    df = spark.createDataFrame([("k", i, a) for i, a in enumerate(amounts)], "k string, i long, a long")
    rows = running_total(df, ["k"], "i", "a", "total", bucket_width=2, low="low").orderBy("i").collect()
    totals = [sum(amounts[:i + 1]) for i in range(len(amounts))]
    assert [r.total for r in rows] == totals
    assert [r.low for r in rows] == [min([0, *totals[:i]]) for i in range(len(amounts))]
