"""Batch booking against a serial model, and the hand case."""

from __future__ import annotations

from decimal import Decimal

from skyloom.plans import booking, pricing, travel


def serial_booking(requests, prices, sold, last_ticket):
    price = {(r.flight_id, r.fare_conditions): (r.recommended_price, r.class_capacity) for r in prices}
    sold = dict(sold)
    out = {}
    for q in sorted(requests, key=lambda r: r.request_id):
        if q.flight_ids is None or None in q.flight_ids:
            out[q.request_id] = ("rejected", "error", None)
            continue
        flights = list(q.flight_ids)
        reason = None
        for f in flights:
            key = (f, q.booking_class)
            if key not in price:
                reason = f"Flight {f} not available"
                break
            if price[key][1] is None:
                reason = "error"
                break
            if sold.get(key, 0) >= price[key][1]:
                reason = f"No seats left on flight {f}"
                break
        if reason is None and len(set(flights)) < len(flights):
            reason = "error"
        if reason:
            out[q.request_id] = ("rejected", reason, None)
            continue
        for f in flights:
            sold[(f, q.booking_class)] = sold.get((f, q.booking_class), 0) + 1
        last_ticket += 1
        total = sum((price[(f, q.booking_class)][0] for f in flights), Decimal(0))
        out[q.request_id] = ("accepted", f"{last_ticket:013d}", total)
    return out


def test_equals_serial_model(spark, sf01):
    t = {n: spark.read.parquet(f"{sf01}/{n}.parquet") for n in
         ("service_requests", "segments", "tickets", "bookings")}
    prices = pricing.PricingRun(spark, sf01).prices
    result = booking.book(t["service_requests"], prices, t["segments"], t["tickets"], t["bookings"]).collect()
    sold = {(r.flight_id, r.fare_conditions): r.sold for r in travel.sold_counts(t["segments"]).collect()}
    last = max(int(r.ticket_no) for r in t["tickets"].select("ticket_no").collect())
    reqs = [r for r in t["service_requests"].collect() if r.kind == "book"]
    want = serial_booking(reqs, prices.collect(), sold, last)
    got = {}
    for r in result:
        got[r.request_id] = (r.status, r.reason, None) if r.status == "rejected" else (r.status, r.ticket_no, r.total_amount)
    assert got == want
    refs = [r.book_ref for r in result if r.status == "accepted"]
    existing = {r.book_ref for r in t["bookings"].collect()}
    assert len(set(refs)) == len(refs) and not set(refs) & existing
    assert all(len(x) == 6 and x.isalnum() and x.upper() == x for x in refs)


def test_hand_case(spark):
    # one seat each on flights 10 and 20; requests [10], [10, 20], [20] accept, reject, accept
    prices = spark.createDataFrame(
        [(10, "Economy", Decimal("100.00"), 1), (20, "Economy", Decimal("50.00"), 1), (30, "Economy", Decimal("5.00"), None)],
        "flight_id long, fare_conditions string, recommended_price decimal(10,2), class_capacity long")
    requests = spark.createDataFrame(
        [(1, "book", "p1", "A", "Economy", [10]), (2, "book", "p2", "B", "Economy", [10, 20]),
         (3, "book", "p3", "C", "Economy", [20]), (4, "book", "p4", "D", "Economy", [20, 20]),
         (5, "book", "p5", "E", "Economy", [99]), (6, "book", "p6", "F", "Economy", [30])],
        "request_id long, kind string, passenger_id string, passenger_name string, booking_class string, "
        "flight_ids array<bigint>")
    segments = spark.createDataFrame([], "ticket_no string, flight_id long, fare_conditions string, price decimal(10,2)")
    tickets = spark.createDataFrame([("0000000000041", "AAAAAA")], "ticket_no string, book_ref string")
    bookings = spark.createDataFrame([("AAAAAA",)], "book_ref string")
    out = {r.request_id: r for r in booking.book(requests, prices, segments, tickets, bookings).collect()}
    assert (out[1].status, out[1].ticket_no, out[1].total_amount) == ("accepted", "0000000000042", Decimal("100.00"))
    assert (out[2].status, out[2].reason) == ("rejected", "No seats left on flight 10")
    assert (out[3].status, out[3].ticket_no) == ("accepted", "0000000000043")
    assert out[4].reason == "No seats left on flight 20" and out[5].reason == "Flight 99 not available" and out[6].reason == "error"


def test_odd_flight_lists(spark):
    # made-up requests
    prices = spark.createDataFrame(
        [(1, "Economy", Decimal("100.00"), 2), (2, "Economy", Decimal("50.00"), 0), (3, "Economy", Decimal("5.00"), None)],
        "flight_id long, fare_conditions string, recommended_price decimal(10,2), class_capacity long")
    lists = [[1, None], [], None, [9, 9], [1, 1], [2, 2], [1], [3, 3], [1, 9, None], [], [1], [1, 1]]
    requests = spark.createDataFrame([(i, "book", "p", "A", "Economy", ids) for i, ids in enumerate(lists)],
                                     "request_id long, kind string, passenger_id string, passenger_name string, "
                                     "booking_class string, flight_ids array<bigint>")
    segments = spark.createDataFrame([], "ticket_no string, flight_id long, fare_conditions string, price decimal(10,2)")
    tickets = spark.createDataFrame([("0000000000041", "AAAAAA")], "ticket_no string, book_ref string")
    result = booking.book(requests, prices, segments, tickets, tickets.select("book_ref")).collect()
    want = serial_booking(requests.collect(), prices.collect(), {}, 41)
    assert {r.request_id: (r.status, r.ticket_no or r.reason, r.total_amount) for r in result} == want
    assert [want[i][1] for i in (0, 2, 3, 4, 5, 7, 8)] == ["error", "error", "Flight 9 not available", "error",
                                                           "No seats left on flight 2", "error", "error"]
    assert want[1] == ("accepted", "0000000000042", 0) and want[11][1] == "No seats left on flight 1"
