"""Travel queries against the DuckDB reference SQL, plus hand cases."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import Row

from skyloom.plans import travel, travel_sql
from tests.compare import assert_same, duck

CASES = [
    (travel.list_airports, travel_sql.LIST_AIRPORTS_SQL),
    (travel.list_cities, travel_sql.LIST_CITIES_SQL),
    (travel.airports_in_city, travel_sql.AIRPORTS_IN_CITY_SQL),
    (travel.inbound_schedule, travel_sql.INBOUND_SCHEDULE_SQL),
    (travel.outbound_schedule, travel_sql.OUTBOUND_SCHEDULE_SQL),
    (travel.route_versions, travel_sql.ROUTE_VERSIONS_SQL),
    (travel.booking_tickets, travel_sql.BOOKING_TICKETS_SQL),
    (travel.ticket_segments, travel_sql.TICKET_SEGMENTS_SQL),
    (travel.boarding_pass_lookup, travel_sql.BOARDING_PASS_LOOKUP_SQL),
    (travel.flight_manifest, travel_sql.FLIGHT_MANIFEST_SQL),
    (travel.seat_occupancy, travel_sql.SEAT_OCCUPANCY_SQL),
    (travel.top_free_seats, travel_sql.TOP_FREE_SEATS_SQL),
    (travel.offer_board, travel_sql.OFFER_BOARD_SQL),
    (travel.busiest_days, travel_sql.BUSIEST_DAYS_SQL),
    (travel.pair_prices, travel_sql.PAIR_PRICES_SQL),
    (travel.free_seat_map, travel_sql.FREE_SEAT_MAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)


def _ts(s):
    return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


ROUTE_SCHEMA = ("route_no string, valid_from timestamp, valid_to timestamp, departure_airport string, "
                "arrival_airport string, airplane_code string, days_of_week array<int>, "
                "scheduled_time_s int, duration_s int")


def test_arrival_wraps_past_midnight_and_lookup_upper_cases(spark):
    routes = spark.createDataFrame([("R1", _ts("2025-01-01"), None, "AAA", "BBB", "M", [1, 2],
                                     23 * 3600 + 1800, 7200)], ROUTE_SCHEMA)
    row = travel.inbound(routes, "bbb").collect()[0]
    assert row.arrival_time == "01:30:00" and row.origin == "AAA"
    assert travel.outbound(routes, "aaa").collect()[0].departure_time == "23:30:00"


def test_null_capacity_is_never_available(spark):
    prices = spark.createDataFrame(
        [Row(flight_id=1, fare_conditions="Comfort", class_capacity=None, recommended_price=Decimal("10.00")),
         Row(flight_id=1, fare_conditions="Economy", class_capacity=2, recommended_price=Decimal("5.00"))],
        "flight_id long, fare_conditions string, class_capacity long, recommended_price decimal(10,2)")
    segments = spark.createDataFrame(
        [("t1", 1, "Economy", None), ("t1", 1, "Economy", None), ("t2", 1, "Economy", Decimal("5.00"))],
        "ticket_no string, flight_id long, fare_conditions string, price decimal(10,2)")
    occ = {r.fare_conditions: r for r in travel.occupancy_report(prices, segments).collect()}
    assert occ["Comfort"].available is False and occ["Comfort"].free_seats is None
    assert occ["Economy"].sold == 2 and occ["Economy"].available is False and occ["Economy"].free_seats == 0


def test_manifest_sorts_seats_as_text(spark):
    passes = spark.createDataFrame([("t1", 7, 1, "2A"), ("t2", 7, 2, "10A"), ("t2", 7, 2, "10A")],
                                   "ticket_no string, flight_id long, boarding_no int, seat_no string")
    assert [r.seat_no for r in travel.manifest(passes, 7).collect()] == ["10A", "2A"]


def test_unknown_city_is_empty(spark, sf001):
    assert travel.airports_in_city(spark, sf001, "No Such City").count() == 0


def test_distinct_segments_are_shared_by_tasks_that_follow_the_table(spark, monkeypatch):
    monkeypatch.setattr("skyloom.operators.spread.ROWS_PER_TASK", 10)
    segments = spark.range(2000).selectExpr("string(id % 1000) AS ticket_no", "id % 3 AS flight_id", "'Economy' AS fare_conditions",
                                            "CAST(5 AS DECIMAL(10,2)) AS price")
    once = travel.distinct_segments(segments.unionByName(segments))
    assert once.count() == segments.distinct().count() and once.rdd.getNumPartitions() == 400
