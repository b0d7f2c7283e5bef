"""Cheapest connections on a made-up network."""

from __future__ import annotations

from decimal import Decimal

from skyloom.plans import fare_routes


def test_cheapest_connections(spark):
    airports = spark.createDataFrame(
        [(code, (city, None)) for code, city in [("AAA", "Alba"), ("ABB", "Alba"), ("CCC", "Corvo"), ("DDD", "Delos"),
                                                 ("EEE", "Elba")]],
        "airport_code string, city struct<en string, ru string>")
    fares = [("AAA", "CCC", "90.00"), ("AAA", "DDD", "40.25"), ("DDD", "CCC", "39.75"), ("AAA", "DDD", "60.00"),
             ("ABB", "EEE", "40.00"), ("EEE", "CCC", "40.00"), ("CCC", "EEE", "-5.00"), ("CCC", "DDD", "0.00")]
    offers = spark.createDataFrame([("Economy", a, b, Decimal(p)) for a, b, p in fares],
                                   "fare_conditions string, departure_airport string, arrival_airport string, "
                                   "recommended_price decimal(10,2)")
    asked = [(1, "search", "Alba", "CCC", "Economy"),       # two airports, equal prices and legs
             (2, "search", "aaa", "Corvo", "Business"),     # no such fares
             (3, "search", "Alba", "ABB", None),            # already there
             (4, "search", "CCC", "EEE", "Economy"),        # only a fare below zero
             (5, "search", "Nowhere", "EEE", "Economy"),
             (6, "search", "CCC", "DDD", "Economy"),        # a free leg
             (7, "book", None, None, "Economy")]
    requests = spark.createDataFrame(asked, "request_id long, kind string, from_point string, to_point string, "
                                            "booking_class string")
    got = {r.request_id: (r.status, r.price, r.path) for r in
           fare_routes.lowest_fares(requests, offers, airports).collect()}
    lost = ("unreachable", None, None)
    assert got == {1: ("ok", Decimal("80.00"), ["AAA", "DDD", "CCC"]), 2: lost, 3: ("ok", Decimal(0), []), 4: lost,
                   5: lost, 6: ("ok", Decimal(0), ["CCC", "DDD"])}
