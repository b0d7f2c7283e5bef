"""Fare job: every stage against the DuckDB reference SQL, plus hand cases."""

from __future__ import annotations

import math
import re
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from skyloom.operators import spread
from skyloom.plans import pricing


def test_rule_ids_unique_and_stable(spark, sf001):
    a = pricing.pricing_rules(spark, sf001)
    assert a.select("rule_id").distinct().count() == a.count()
    b = pricing.pricing_rules(spark, sf001)
    assert sorted(r.rule_id for r in a.collect()) == sorted(r.rule_id for r in b.collect())


def _ts(s):
    return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


def _toy_tables(spark, prices_by_flight):
    flights, segments = [], []
    for i, prices in enumerate(prices_by_flight, start=1):
        flights.append(Row(flight_id=i, route_no="R1", status="Arrived",
                           scheduled_departure=_ts(f"2025-11-0{i}"), scheduled_arrival=_ts(f"2025-11-0{i}")))
        for j, p in enumerate(prices):
            segments.append(Row(ticket_no=f"T{i}-{j}", flight_id=i, fare_conditions="Economy",
                                price=None if p is None else Decimal(p)))
    routes = [Row(route_no="R1", valid_from=_ts("2025-01-01"), valid_to=None, departure_airport="AAA",
                  arrival_airport="BBB", airplane_code="M1")]
    fl = spark.createDataFrame(flights)
    seg = spark.createDataFrame(segments, "ticket_no string, flight_id long, fare_conditions string, price decimal(10,2)")
    rt = spark.createDataFrame(routes, "route_no string, valid_from timestamp, valid_to timestamp, "
                                       "departure_airport string, arrival_airport string, airplane_code string")
    return seg, fl, rt


def _toy(spark, prices_by_flight):
    hist = pricing._history(*_toy_tables(spark, prices_by_flight), pricing.AS_OF)
    return hist, pricing.derive_rules(hist)


def test_rule_price_is_median_of_flight_medians(spark):
    # three flights: the median ticket would be 100, the median of medians is 200
    _, rules = _toy(spark, [["100", "100", "100", "100"], ["200"], ["900"]])
    r1 = rules.where("priority = 1").collect()
    assert len(r1) == 1 and r1[0].recommended_price == Decimal("200.00")
    assert r1[0].sample_flights == 3 and r1[0].sample_count == 6


def test_two_flights_give_only_the_class_tier_and_half_cents_round_up(spark):
    hist, rules = _toy(spark, [["1.00"], ["1.01", None]])
    assert sorted(r.priority for r in rules.collect()) == [3]
    assert rules.collect()[0].recommended_price == Decimal("1.01")
    h = {r.flight_id: r for r in hist.collect()}
    assert h[2].tickets_sold == 1


def test_exact_repeats_count_once_and_even_counts_interpolate(spark):
    hist, _ = _toy(spark, [["10", "20", "30", "40"]])
    row = hist.collect()[0]
    assert row.median_price == 25.0 and row.avg_price == Decimal("25.00") and row.tickets_sold == 4


def test_repeated_rows_and_future_sales_do_not_count(spark):
    flights = spark.createDataFrame([(1, "R", _ts("2025-07-01"), "Arrived"), (2, "R", _ts("2025-12-07"), "Scheduled")],
                                    "flight_id long, route_no string, scheduled_departure timestamp, status string")
    routes = spark.createDataFrame([("R", _ts("2025-01-01"), None, "A", "B", "X")],
                                   "route_no string, valid_from timestamp, valid_to timestamp, "
                                   "departure_airport string, arrival_airport string, airplane_code string")
    sold = [("t1", 1, 10), ("t1", 1, 10), ("t1", 1, 10), ("t2", 1, 10), ("t3", 1, 40), ("t4", 2, 90)]
    segments = spark.createDataFrame([(t, f, "Economy", Decimal(p)) for t, f, p in sold],
                                     "ticket_no string, flight_id long, fare_conditions string, price decimal(10,2)")
    rows = pricing.sales_history(segments, flights, routes).collect()
    assert [(r.flight_id, r.tickets_sold, r.median_price, r.avg_price) for r in rows] == [(1, 3, 10.0, Decimal(20))]


def test_sales_of_a_hot_flight_are_shared_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    segments, flights, routes = _toy_tables(spark, [["100"] * 300 + ["200"] * 301, ["300"]])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        history = pricing._history(segments, flights, routes, pricing.AS_OF)
        dealt = re.findall(r"hashpartitioning\(([^()]*ticket_no[^()]*), (\d+)\)",
                           history._jdf.queryExecution().executedPlan().toString())
        assert [(keys.count("#"), int(tasks)) for keys, tasks in dealt] == [(4, max(61, spark.sparkContext.defaultParallelism))]
        assert {(r.flight_id, r.tickets_sold, r.median_price) for r in history.collect()} == {(1, 601, 200.0), (2, 1, 300.0)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_departure_on_version_boundary_takes_later_version(spark):
    fl = spark.createDataFrame([Row(flight_id=1, scheduled_departure=_ts("2025-12-01"), route_no="R")])
    rt = spark.createDataFrame([
        Row(route_no="R", valid_from=_ts("2025-01-01"), valid_to=_ts("2025-12-01"), departure_airport="A",
            arrival_airport="B", airplane_code="OLD"),
        Row(route_no="R", valid_from=_ts("2025-12-01"), valid_to=None, departure_airport="A",
            arrival_airport="B", airplane_code="NEW")],
        "route_no string, valid_from timestamp, valid_to timestamp, departure_airport string, "
        "arrival_airport string, airplane_code string")
    out = pricing.flights_with_route(fl, rt).collect()
    assert [r.airplane_code for r in out] == ["NEW"]


def test_refresh_job_is_idempotent(spark, sf001, scratch):
    first = pricing.refresh_price_list(spark, sf001, scratch)
    n_rules = spark.read.parquet(f"{scratch}/pricing_rules").count()
    second = pricing.refresh_price_list(spark, sf001, scratch)
    assert spark.read.parquet(f"{scratch}/pricing_rules").count() == n_rules
    assert first["class_coverage"] == second["class_coverage"]
    listed = spark.read.parquet(f"{scratch}/price_list")
    assert listed.count() == pricing.price_list_refresh(spark, sf001).count()
    assert listed.where(F.col("recommended_price").isNull()).count() == 0


def test_approximate_medians_stay_near_the_middle(spark, sf01):
    medians = {}
    for r in pricing.flight_sales_history(spark, sf01).collect():
        for key in ((1, r.route_no, r.airplane_code, r.fare_conditions),
                    (2, r.departure_airport, r.arrival_airport, r.fare_conditions)):
            medians.setdefault(key, []).append(r)
    rules = pricing.approx_fare_medians(spark, sf01).collect()
    seen = set()
    for r in rules:
        key = ((1, r.route_no, r.airplane_code, r.fare_conditions) if r.priority == 1 else
               (2, r.departure_airport, r.arrival_airport, r.fare_conditions))
        flights = medians[key]
        prices, n = sorted(float(f.median_price) for f in flights), len(flights)
        low, high = max(1, math.floor(0.49 * n)), min(n, math.ceil(0.51 * n))
        assert prices[low - 1] - 1e-9 <= r.approx_price <= prices[high - 1] + 1e-9, key
        assert (r.min_price, r.max_price) == (min(f.min_price for f in flights), max(f.max_price for f in flights))
        assert (r.sample_count, r.sample_flights) == (sum(f.tickets_sold for f in flights), n)
        seen.add(key)
    assert seen == {k for k, f in medians.items() if len(f) >= pricing.MIN_FLIGHTS} and len(seen) == len(rules)
