"""Itinerary search against a serial walk of the same rules, and hand cases."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from skyloom.plans import pricing, search, travel

UTC = timezone.utc


def serial_search(requests, legs, airports):
    def names(point):
        out = set()
        for a in airports:
            if point is not None and (a.airport_code == point.upper() or a.city.en == point or a.city.ru == point):
                out.add(a.airport_code)
        return out

    results = {}
    for q in requests:
        if q.kind != "search":
            continue
        max_conn = 5 if q.max_connections is None else q.max_connections
        limit = 50 if q.result_limit is None else q.result_limit
        origins, dests = names(q.from_point), names(q.to_point)
        day = datetime(q.departure_date.year, q.departure_date.month, q.departure_date.day, tzinfo=UTC)
        mine = [leg for leg in legs if leg.fare_conditions == q.booking_class]
        level = [([leg], [leg.departure_airport, leg.arrival_airport]) for leg in mine
                 if leg.departure_airport in origins and day <= leg.scheduled_departure.replace(tzinfo=UTC) < day + timedelta(days=1)]
        found = []
        conn = 0
        while level:
            found += [(conn, sum(x.recommended_price for x in p), [x.flight_id for x in p], p) for p, _ in level
                      if p[-1].arrival_airport in dests]
            if len(found) >= limit or conn >= max_conn:
                break
            nxt = []
            for p, seen in level:
                last = p[-1]
                for leg in mine:
                    if (leg.departure_airport == last.arrival_airport and leg.arrival_airport not in seen
                            and leg.scheduled_departure > last.scheduled_arrival + timedelta(hours=1)):
                        nxt.append((p + [leg], seen + [leg.arrival_airport]))
            level = nxt
            conn += 1
        found.sort(key=lambda r: (r[0], r[1], r[2]))
        for c, total, ids, p in found[:limit]:
            results[(q.request_id, tuple(ids))] = (p[0].departure_airport, p[-1].arrival_airport, total, c)
    return results


def _got(df):
    return {(r.request_id, tuple(r.flight_ids)): (r.origin, r.destination, r.total_price, r.connections)
            for r in df.collect()}


def test_equals_serial_walk(spark, sf001):
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("service_requests", "segments", "flights", "airports")}
    offers = travel.offers(pricing.PricingRun(spark, sf001).prices, t["segments"])
    legs = search.legs_for_search(offers, t["flights"]).withColumnRenamed("booking_class", "fare_conditions").collect()
    want = serial_search(t["service_requests"].collect(), legs, t["airports"].collect())
    got = _got(search.itineraries(t["service_requests"], offers, t["flights"], t["airports"]))
    assert got == want


def test_hand_cases(spark):
    def ts(h, m=0, day=2):
        return datetime(2025, 12, day, h, m, tzinfo=UTC)

    offers = spark.createDataFrame([
        (1, "Economy", "AAA", "BBB", ts(8), Decimal("100.00"), 5),
        (2, "Economy", "BBB", "CCC", ts(11), Decimal("10.00"), 5),     # leaves exactly 1 h after arrival
        (3, "Economy", "BBB", "CCC", ts(11, 1), Decimal("20.00"), 5),
        (4, "Economy", "AAA", "CCC", ts(9), Decimal("500.00"), 5),      # direct, dearer, ranks first
        (5, "Economy", "BBB", "AAA", ts(12), Decimal("1.00"), 5),
        (6, "Economy", "AAA", "CCC", ts(14), Decimal("1.00"), 5),       # A -> B -> A -> C repeats A
    ], "flight_id long, fare_conditions string, departure_airport string, arrival_airport string, "
       "scheduled_departure timestamp, recommended_price decimal(10,2), free_seats long")
    flights = spark.createDataFrame([(1, ts(10)), (2, ts(12)), (3, ts(12)), (4, ts(11)), (5, ts(13)), (6, ts(15))],
                                    "flight_id long, scheduled_arrival timestamp")
    airports = spark.sql("SELECT * FROM VALUES ('AAA', named_struct('en', 'Alpha', 'ru', 'Альфа')), "
                         "('BBB', named_struct('en', 'Beta', 'ru', CAST(NULL AS STRING))), "
                         "('CCC', named_struct('en', 'Gamma', 'ru', 'Гамма')) AS t(airport_code, city)")
    requests = spark.sql("SELECT 1L AS request_id, 'search' AS kind, 'aaa' AS from_point, 'Gamma' AS to_point, "
                         "DATE '2025-12-02' AS departure_date, 'Economy' AS booking_class, "
                         "CAST(NULL AS INT) AS max_connections, CAST(NULL AS INT) AS result_limit")
    out = search.itineraries(requests, offers, flights, airports).orderBy("connections", "total_price").collect()
    # direct flights rank before the cheaper one-stop path; 1 -> 2 leaves exactly one hour after
    # arrival, and 1 -> 5 -> 6 repeats AAA, so neither is a path
    assert [list(r.flight_ids) for r in out] == [[6], [4], [1, 3]]


def test_many_ways_through_the_same_airports(spark):
    # made-up timetable: a few airports, many flights between them, and fares that tie
    rng = random.Random(3)
    start = datetime(2025, 12, 2, tzinfo=UTC)
    offers, arrivals = [], []
    for i in range(150):
        src, dst = rng.sample(["AAA", "BBB", "CCC", "DDD"], 2) if i % 12 else ("DDD", "EEE")
        leaves = start + timedelta(minutes=30 * rng.randrange(96))
        offers.append((i, "Economy", src, dst, leaves, Decimal(rng.randrange(1, 6) * 10), 5))
        arrivals.append((i, leaves + timedelta(minutes=30 * rng.randrange(1, 6))))
    offers = spark.createDataFrame(offers, "flight_id long, fare_conditions string, departure_airport string, "
                                           "arrival_airport string, scheduled_departure timestamp, "
                                           "recommended_price decimal(10,2), free_seats long")
    flights = spark.createDataFrame(arrivals, "flight_id long, scheduled_arrival timestamp")
    airports = spark.sql("SELECT code AS airport_code, named_struct('en', if(code IN ('BBB', 'EEE'), 'Twin', code), 'ru', "
                         "CAST(NULL AS STRING)) AS city FROM VALUES ('AAA'), ('BBB'), ('CCC'), ('DDD'), ('EEE') AS t(code)")
    asked = [(i, "search", rng.choice(["AAA", "ccc", "Twin"]), rng.choice(["EEE", "Twin", "DDD", "nowhere"]), start.date(),
              "Economy", rng.choice([None, -1, 0, 1, 2, 4]), rng.choice([None, 1, 3, 7, 200])) for i in range(60)]
    requests = spark.createDataFrame(asked, "request_id long, kind string, from_point string, to_point string, "
                                            "departure_date date, booking_class string, max_connections int, result_limit int")
    legs = search.legs_for_search(offers, flights).withColumnRenamed("booking_class", "fare_conditions").collect()
    got = _got(search.itineraries(requests, offers, flights, airports))
    assert got == serial_search(requests.collect(), legs, airports.collect()) and len({k[0] for k in got}) > 30


def test_keeps_few_paths_where_cheap_ones_suffice(spark, monkeypatch):
    # made-up timetable: one way out, then many airports and flights; only the way over one airport is cheap
    start = datetime(2025, 12, 2, 8, tzinfo=UTC)
    plan = [("AAA", "HUB", 0, 10)]
    for via in range(20):
        plan += [("HUB", f"V{via:02}", 5 + hour, 10 + via) for hour in range(20)]
        plan += [(f"V{via:02}", "ZZZ", 20 + hour, 10) for hour in range(10)]
    offers = spark.createDataFrame(
        [(i, "Economy", src, dst, start + timedelta(hours=hour), Decimal(price), 5)
         for i, (src, dst, hour, price) in enumerate(plan)],
        "flight_id long, fare_conditions string, departure_airport string, arrival_airport string, "
        "scheduled_departure timestamp, recommended_price decimal(10,2), free_seats long")
    flights = offers.selectExpr("flight_id", "scheduled_departure + INTERVAL 30 MINUTES AS scheduled_arrival")
    airports = spark.createDataFrame([(code, (code, None)) for code in sorted({leg[0] for leg in plan} | {"ZZZ"})],
                                     "airport_code string, city struct<en: string, ru: string>")
    requests = spark.createDataFrame(
        [(1, "search", "AAA", "ZZZ", start.date(), "Economy", None, 40), (2, "search", "AAA", "AAA", start.date(), "Economy", None, 40)],
        "request_id long, kind string, from_point string, to_point string, departure_date date, booking_class string, "
        "max_connections int, result_limit int")
    legs = search.legs_for_search(offers, flights).withColumnRenamed("booking_class", "fare_conditions").collect()
    kept = []

    def cut_counted(df, real=search.cut_counted):
        out, rows = real(df)
        kept.append(rows)
        return out, rows

    monkeypatch.setattr(search, "cut_counted", cut_counted)
    got = _got(search.itineraries(requests, offers, flights, airports))
    assert got == serial_search(requests.where("request_id = 1").collect(), legs, airports.collect()) and len(got) == 40
    assert sum(kept) < 40
