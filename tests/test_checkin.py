"""Batch check-in: reference SQL, a serial model, and the hand case."""

from __future__ import annotations

import os

import pytest

from skyloom.plans import checkin, checkin_sql
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(checkin.check_in_batch(spark, d), duck(d), checkin_sql.CHECK_IN_BATCH_SQL)


def test_serial_model_on_sf(spark, sf01):
    t = {n: spark.read.parquet(f"{sf01}/{n}.parquet") for n in ("service_requests", "segments", "boarding_passes")}
    result = {r.request_id: r for r in checkin.check_in_batch(spark, sf01).collect()}
    free = {}
    for r in checkin.free_seats(spark.read.parquet(f"{sf01}/flights.parquet"),
                                spark.read.parquet(f"{sf01}/routes.parquet"),
                                spark.read.parquet(f"{sf01}/seats.parquet"), t["boarding_passes"], 0).collect():
        free.setdefault((r.flight_id, r.fare_conditions), []).append((r.seat_rank, r.seat_no))
    cls = {(r.ticket_no, r.flight_id): r.fare_conditions for r in t["segments"].collect()}
    has = {(r.ticket_no, r.flight_id) for r in t["boarding_passes"].collect()}
    last = {}
    for r in t["boarding_passes"].collect():
        last[r.flight_id] = max(last.get(r.flight_id, 0), r.boarding_no)
    queues = {k: [s for _, s in sorted(v)] for k, v in free.items()}
    reqs = sorted((r for r in t["service_requests"].collect() if r.kind == "checkin"), key=lambda r: r.request_id)
    for q in reqs:
        key = (q.ticket_no, q.flight_id)
        got = result[q.request_id]
        if key not in cls:
            assert got.reason == "Ticket not found"
        elif key in has:
            assert got.reason == "Already checked in"
        elif queues.get((q.flight_id, cls[key])):
            seat = queues[(q.flight_id, cls[key])].pop(0)
            last[q.flight_id] = last.get(q.flight_id, 0) + 1
            has.add(key)
            assert (got.status, got.seat_no, got.boarding_no) == ("accepted", seat, last[q.flight_id])
        else:
            assert got.reason == "No seats left"


def test_hand_case(spark):
    t0 = "2025-01-01 00:00:00"
    requests = spark.createDataFrame(
        [(1, "checkin", "t1", 7), (2, "checkin", "t1", 7), (3, "checkin", "t2", 7), (4, "checkin", "t9", 7)],
        "request_id long, kind string, ticket_no string, flight_id long")
    segments = spark.createDataFrame([("t1", 7, "Economy"), ("t2", 7, "Economy")],
                                     "ticket_no string, flight_id long, fare_conditions string")
    passes = spark.createDataFrame([("t0", 7, 4, "1B")], "ticket_no string, flight_id long, boarding_no int, seat_no string")
    flights = spark.sql(f"SELECT 7L AS flight_id, 'R' AS route_no, TIMESTAMP '{t0}' AS scheduled_departure")
    routes = spark.sql("SELECT 'R' AS route_no, TIMESTAMP '2024-01-01 00:00:00' AS valid_from, "
                       "CAST(NULL AS TIMESTAMP) AS valid_to, 'A' AS departure_airport, 'B' AS arrival_airport, "
                       "'M1' AS airplane_code")
    seats = spark.createDataFrame([("M1", "1A", "Economy"), ("M1", "1B", "Economy"), ("M1", "2A", "Business")],
                                  "airplane_code string, seat_no string, fare_conditions string")
    out = {r.request_id: r for r in checkin.check_in(requests, segments, passes, flights, routes, seats).collect()}
    assert (out[1].status, out[1].seat_no, out[1].boarding_no) == ("accepted", "1A", 5)
    assert out[2].reason == "Already checked in" and out[3].reason == "No seats left"
    assert out[4].reason == "Ticket not found"
