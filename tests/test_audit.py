"""Audits of the airline tables against reference SQL, and their corner cases on made-up rows."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from skyloom.plans import audit, audit_sql
from tests.compare import assert_same, duck

CASES = [(audit.sales_data_audit, audit_sql.SALES_DATA_AUDIT_SQL),
         (audit.booking_reconciliation, audit_sql.BOOKING_RECONCILIATION_SQL),
         (audit.timetable_fulfilment, audit_sql.TIMETABLE_FULFILMENT_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_equals_reference_sql(spark, folder, query, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def _day(n):
    return datetime(2025, 6, n, tzinfo=timezone.utc)


def test_versions_that_touch_or_are_empty_do_not_overlap(spark):
    rows = [("A", _day(1), _day(5)), ("A", _day(5), _day(9)), ("A", _day(6), _day(6)),      # touching, and empty
            ("B", _day(1), None), ("B", _day(3), _day(4)), ("B", _day(7), _day(8)),          # inside an open one
            ("C", _day(1), _day(3)), ("C", _day(2), _day(4)), ("C", _day(4), None)]
    routes = spark.createDataFrame(rows, "route_no string, valid_from timestamp, valid_to timestamp")
    got = {(r.route_no, r.valid_from.day) for r in audit.overlapping_versions(routes).collect()}
    assert got == {("B", 1), ("B", 3), ("B", 7), ("C", 1), ("C", 2)}


def test_copies_beyond_the_first(spark):
    df = spark.createDataFrame([(1, None)] * 3 + [(1, 2), (4, 4), (4, 4)], "a int, b int")
    assert sorted((r.a, r.b or 0) for r in audit.surplus_copies(df).collect()) == [(1, 0), (1, 0), (4, 4)]
