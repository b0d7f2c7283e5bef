"""Rebooking after cancellations against serving one leg after the other."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from skyloom.plans import pricing, rebooking, travel

START = datetime(2025, 12, 2, tzinfo=timezone.utc)


def served_in_turn(segments, flights, routes, offers):
    """Brute force: every leg looks through all offers."""
    at = {f.flight_id: f for f in flights}
    seats = {(o.flight_id, o.fare_conditions): o.free_seats for o in offers}
    on_ticket, legs = {}, {}
    for s in segments:
        on_ticket.setdefault(s.ticket_no, set()).add(s.flight_id)
        f = at.get(s.flight_id)
        if f and f.status == "Cancelled" and f.scheduled_departure.replace(tzinfo=timezone.utc) >= pricing.AS_OF:
            legs[s.ticket_no, s.flight_id] = s.fare_conditions
    out = {}
    for (ticket, flight), fare in sorted(legs.items(), key=lambda x: (at[x[0][1]].scheduled_departure, x[0][1], x[0][0])):
        lost = at[flight]
        pair = next(((r.departure_airport, r.arrival_airport) for r in routes if r.route_no == lost.route_no
                     and r.valid_from <= lost.scheduled_departure and (r.valid_to is None or lost.scheduled_departure < r.valid_to)), None)
        fitting = [o for o in offers if o.fare_conditions == fare and (o.departure_airport, o.arrival_airport) == pair
                   and o.scheduled_departure > lost.scheduled_departure and seats[o.flight_id, fare] > 0
                   and o.flight_id not in on_ticket[ticket]]
        best = min(fitting, key=lambda o: (o.scheduled_departure, o.flight_id), default=None)
        out[ticket, flight] = (fare, best and best.flight_id, best and best.scheduled_departure)
        if best:
            seats[best.flight_id, fare] -= 1
            on_ticket[ticket].add(best.flight_id)
    return out


def _assert_served(segments, flights, routes, offers):
    rows = rebooking.rebook(segments, flights, routes, offers).collect()
    got = {(r.ticket_no, r.flight_id): (r.fare_conditions, r.new_flight_id, r.new_departure) for r in rows}
    assert len(rows) == len(got)
    assert got == served_in_turn(*(df.collect() for df in (segments, flights, routes, offers)))
    return got


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_tickets_with_several_legs_in_a_market(spark, seed):
    # made-up sales: two markets, scarce seats, and few tickets that hold many flights
    rng = random.Random(seed)
    flights = [(i, rng.choice(["R1", "R1", "R2", "R9"]), "Cancelled" if i % 3 == 0 else "Scheduled",
                START + timedelta(hours=rng.randrange(40))) for i in range(60)]
    pairs = {"R1": ("AAA", "BBB"), "R2": ("BBB", "AAA"), "R9": None}
    offers = [(i, fare, *pairs[route], leaves, Decimal("1.00"), rng.randrange(1, 4)) for i, route, status, leaves in flights
              for fare in ("Economy", "Business") if status != "Cancelled" and pairs[route]]
    sold = [(f"{rng.randrange(40):013d}", rng.randrange(60), rng.choice(["Economy", "Economy", "Business"]), None) for _ in range(300)]
    sold = list({s[:2]: s for s in sold}.values())
    got = _assert_served(
        spark.createDataFrame(sold + sold[:20], "ticket_no string, flight_id long, fare_conditions string, price decimal(10,2)"),
        spark.createDataFrame(flights, "flight_id long, route_no string, status string, scheduled_departure timestamp"),
        spark.createDataFrame([(r, START - timedelta(days=9), None, *p, "X") for r, p in pairs.items() if p],
                              "route_no string, valid_from timestamp, valid_to timestamp, departure_airport string, "
                              "arrival_airport string, airplane_code string"),
        spark.createDataFrame(offers, "flight_id long, fare_conditions string, departure_airport string, arrival_airport string, "
                                      "scheduled_departure timestamp, recommended_price decimal(10,2), free_seats long"))
    assert {new is None for _, new, _ in got.values()} == {True, False}


def test_table_rows(spark, sf01):
    t = {n: spark.read.parquet(f"{sf01}/{n}.parquet") for n in ("segments", "flights", "routes")}
    offers = travel.offers(pricing.PricingRun(spark, sf01).prices, t["segments"])
    assert _assert_served(t["segments"], t["flights"], t["routes"], offers)
