"""Reports on sold legs and daily stock: reference SQL, and corner cases on made-up rows."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest

from skyloom.operators.scan import positions_in_groups, running_total
from skyloom.plans import sales_reports


def test_positions_of_a_group_that_fills_many_ranges(spark):
    rows = spark.range(20000).selectExpr("if(id % 10 = 0, id % 7, 99) as k", "nullif(id * 7919 % 20011, 5) as v")
    got = positions_in_groups(rows, ["k"], [rows.v.asc_nulls_last()], "p").collect()
    groups = {}
    for r in got:
        groups.setdefault(r.k, []).append((r.v is None, r.v or 0, r.p))
    assert len(groups) == 8 and len(got) == 20000
    for members in groups.values():
        assert [p for *_, p in sorted(members)] == list(range(1, len(members) + 1))


def test_flights_that_touch_do_not_clash(spark):
    start = datetime(2025, 7, 1, tzinfo=timezone.utc)
    hours = {1: (0, 2), 2: (2, 4), 3: (3, 9), 4: (5, 6), 5: (20, 20)}
    flights = spark.createDataFrame([(f, "Scheduled", start + timedelta(hours=a), start + timedelta(hours=b))
                                     for f, (a, b) in hours.items()],
                                    "flight_id long, status string, scheduled_departure timestamp, scheduled_arrival timestamp")
    tickets = spark.createDataFrame([("a", "p"), ("b", "p"), ("c", "q")], "ticket_no string, passenger_id string")
    sold = [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 4), ("b", 4), ("a", 5), ("b", 5), ("c", 3), ("x", 3)]
    segments = spark.createDataFrame(sold, "ticket_no string, flight_id long")
    got = {tuple(r)[1:] for r in sales_reports.clashing_legs(segments, tickets, flights).collect()}
    assert got == {("a", 2, 1, 0), ("a", 3, 3, 0), ("a", 4, 2, 1), ("b", 4, 2, 1), ("a", 5, 1, 1), ("b", 5, 1, 1)}


def test_only_passengers_with_flights_close_in_time_are_compared(spark, monkeypatch):
    compared = set()

    def seen(df, *args, **kwargs):
        compared.update(r.passenger_id for r in df.select("passenger_id").distinct().collect())
        return running_total(df, *args, **kwargs)

    monkeypatch.setattr(sales_reports, "running_total", seen)
    flights = spark.sql("""SELECT * FROM VALUES
        (1L, 'Arrived', TIMESTAMP'2025-06-01 10:00:00Z', TIMESTAMP'2025-06-01 12:00:00Z'),
        (2L, 'Arrived', TIMESTAMP'2025-06-09 10:00:00Z', TIMESTAMP'2025-06-09 12:00:00Z'),
        (3L, 'Arrived', TIMESTAMP'2025-06-07 10:00:00Z', TIMESTAMP'2025-06-11 12:00:00Z')
        AS t(flight_id, status, scheduled_departure, scheduled_arrival)""")
    tickets = spark.createDataFrame([("a", "apart"), ("b", "long")], "ticket_no string, passenger_id string")
    segments = spark.createDataFrame([("a", 1), ("a", 2), ("b", 2), ("b", 3)], "ticket_no string, flight_id long")
    clashes = {tuple(r) for r in sales_reports.clashing_legs(segments, tickets, flights).collect()}
    assert clashes == {("long", "b", 2, 1, 0), ("long", "b", 3, 1, 0)}
    assert compared == {"long"}
