"""Price list changes and forecast errors on made-up price lists, and both jobs over stored tables."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from skyloom.plans import price_review, pricing
from skyloom.sources.tables import Tables

PRICES = "flight_id long, fare_conditions string, scheduled_departure timestamp, recommended_price decimal(10,2)"


def _on(month):
    return datetime(2025, month, 15, tzinfo=timezone.utc)


def test_changes(spark):
    old = spark.createDataFrame([(1, "Economy", _on(11), Decimal(10)), (2, "Economy", _on(12), Decimal(20)),
                                 (3, "Economy", _on(12), Decimal(30)), (3, "Comfort", _on(12), Decimal(35))], PRICES)
    new = spark.createDataFrame([(3, "Economy", _on(12), Decimal("28.50")), (3, "Comfort", _on(12), Decimal(35)),
                                 (4, "Economy", _on(12), Decimal(40))], PRICES)
    got = {(r.flight_id, r.change, r.old_price, r.new_price, r.difference)
           for r in price_review.changed_entries(old, new).collect()}
    assert got == {(1, "departed", Decimal(10), None, None), (2, "dropped", Decimal(20), None, None),
                   (3, "repriced", Decimal(30), Decimal("28.50"), Decimal("-1.50")),
                   (4, "added", None, Decimal(40), None)}
    assert price_review.changed_entries(old, old).isEmpty()


def test_errors_per_tier(spark):
    forecast = spark.createDataFrame(
        [(1, "Economy", 1, Decimal(10)), (2, "Economy", 1, Decimal(20)), (3, "Economy", None, None),
         (4, "Economy", 1, Decimal(99))], "flight_id long, fare_conditions string, rule_priority int, "
                                          "recommended_price decimal(10,2)")
    actual = spark.createDataFrame([(1, "Economy", 13.0), (2, "Economy", 19.0), (3, "Economy", 5.0)],
                                   "flight_id long, fare_conditions string, median_price double")
    rows = price_review.error_summary(price_review.forecast_errors(forecast, actual)).collect()
    assert {tuple(r) for r in rows} == {(1, "Economy", 2, -1.0, 2.0, 3.0), (None, "Economy", 1, None, None, None)}


def test_jobs_over_stored_tables(spark, sf001):
    changes = price_review.price_list_changes(spark, sf001).groupBy("change").count().collect()
    old = pricing.published_price_rows(spark, sf001, price_review.PREVIOUS).count()
    new = pricing.published_price_rows(spark, sf001).count()
    n = {r["change"]: r["count"] for r in changes}
    assert new - old == n.get("added", 0) - n.get("departed", 0) - n.get("dropped", 0)

    summary = price_review.fare_backtest(spark, sf001).collect()
    sold = {(r.flight_id, r.fare_conditions): r.median_price for r in pricing.flight_sales_history(spark, sf001).collect()}
    errors = {}
    for r in pricing.upcoming_fare_grid(spark, sf001, price_review.CUTOFF).collect():
        if (r.flight_id, r.fare_conditions) in sold:
            errors.setdefault((r.rule_priority, r.fare_conditions), []).append(
                float(r.recommended_price) - sold[r.flight_id, r.fare_conditions])
    assert {(r.rule_priority, r.fare_conditions): r.compared for r in summary} == {k: len(v) for k, v in errors.items()}
    for r in summary:
        e = errors[r.rule_priority, r.fare_conditions]
        assert r.mean_error == pytest.approx(sum(e) / len(e)) and r.worst_error == pytest.approx(max(map(abs, e)))


def test_rule_periods_equal_the_rules_of_each_date(spark, sf001):
    rules = {}
    for n, date in enumerate(price_review.MONTHS):
        for r in pricing.pricing_rules(spark, sf001, date).collect():
            pair = (r.departure_airport, r.arrival_airport) if r.priority == 2 else (None, None)
            rules[(r.priority, r.route_no, r.airplane_code, *pair, r.fare_conditions), n] = r.recommended_price
    days = [d.replace(tzinfo=None) for d in price_review.MONTHS] + [None]
    want = set()
    for (rule, n), price in rules.items():
        if rules.get((rule, n - 1), "none") != price:
            end = n
            while rules.get((rule, end), "none") == price:
                end += 1
            want.add((*rule, days[n], days[end], price))
    got = [tuple(r) for r in price_review.fare_rule_history(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_storing_a_date_again_leaves_the_others(spark, sf001, scratch):
    first, second = price_review.MONTHS[-2:]
    both = price_review.archive_rules(spark, sf001, f"{scratch}/rules", [first, second]).count()
    again = price_review.archive_rules(spark, sf001, f"{scratch}/rules", [second]).count()
    assert 0 < again < both == spark.read.parquet(f"{scratch}/rules").count()


def test_price_control_equals_a_lookup_per_leg(spark, sf001):
    t = Tables(spark, sf001)
    prices = {}
    for date in price_review.MONTHS:
        for r in pricing.published_price_rows(spark, sf001, date).collect():
            prices[date, r.flight_id, r.fare_conditions] = r.recommended_price
    booked = {r.book_ref: r.at for r in t.bookings.selectExpr("book_ref", "unix_micros(book_date) as at").collect()}
    bookings = {r.ticket_no: booked.get(r.book_ref) for r in t.tickets.collect()}
    want = {}
    for ticket, flight, fare, price in t.segments.select("ticket_no", "flight_id", "fare_conditions", "price").distinct().collect():
        lists = [d for d in price_review.MONTHS
                 if bookings.get(ticket) is not None and d.timestamp() * 1e6 <= bookings[ticket]]
        if not lists:
            continue
        row = want.setdefault((lists[-1].replace(tzinfo=None), fare), [0, 0, 0, 0, Decimal(0), Decimal(0)])
        listed = prices.get((lists[-1], flight, fare))
        row[0] += 1
        if listed is None or price is None:
            row[1 if listed is None else 2] += 1
        else:
            row[3] += price != listed
            row[4] += price
            row[5] += listed
    got = {tuple(r)[:2]: list(r)[2:] for r in price_review.off_list_sales(spark, sf001).collect()}
    assert got == want and sum(r[3] for r in want.values()) > 0
