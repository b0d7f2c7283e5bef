"""Whole jobs leave the tables behind that they promise; each is read back here."""

from __future__ import annotations

from pyspark.sql import functions as F

from skyloom.plans import booking, checkin, normalize, people
from skyloom.sources.people_xml import read_people_records
from skyloom.sources.tables import Tables, path_exists
from tests.test_people import HAND, _frames


def test_booking_appends_its_rows(spark, sf001, scratch):
    result = booking.run_booking(spark, sf001, scratch)
    accepted = result.where("status = 'accepted'")
    stored = {n: spark.read.parquet(f"{scratch}/{n}") for n in ("bookings", "tickets", "segments")}
    refs = {r.book_ref: r.total_amount for r in accepted.collect()}
    assert refs and {r.book_ref: r.total_amount for r in stored["bookings"].collect()} == refs
    tickets = {r.ticket_no: r.book_ref for r in stored["tickets"].collect()}
    assert sorted(tickets.values()) == sorted(refs) and stored["tickets"].where("not outbound").isEmpty()
    paid = {r.ticket_no: r.paid for r in stored["segments"].groupBy("ticket_no").agg(F.sum("price").alias("paid")).collect()}
    assert {tickets[t]: p for t, p in paid.items()} == refs


def test_check_in_appends_passes_without_shared_seats(spark, sf001, scratch):
    result = checkin.run_check_in(spark, sf001, scratch)
    new = spark.read.parquet(f"{scratch}/boarding_passes")
    assert new.count() == result.where("status = 'accepted'").count() > 0
    held = Tables(spark, sf001).boarding_passes.select("flight_id", "seat_no")
    assert new.join(held, ["flight_id", "seat_no"], "left_semi").isEmpty()
    assert new.select("flight_id", "seat_no").distinct().count() == new.count()


def test_consolidation_stores_document_and_losses(spark, scratch):
    rows = people.consolidate_records(_frames(spark, HAND), scratch)
    stored = read_people_records(spark, f"{scratch}/people_document")
    assert stored.count() == rows.count() == 3
    assert [r.frag_id for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [5]
    assert {"malformed", "no_key", "unresolved_ref"} == {
        r.kind for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    assert spark.read.parquet(f"{scratch}/violations").isEmpty()


def test_a_document_that_breaks_a_rule_is_not_written(spark, scratch):
    # a made-up record with an id that is too short
    people.consolidate_records(_frames(spark, [*HAND, '<person id="P1"><firstname>A</firstname></person>']), scratch)
    assert "bad_id" in {r.rule for r in spark.read.parquet(f"{scratch}/violations").collect()}
    assert not path_exists(spark, f"{scratch}/people_document")


def test_deleted_people_leave_the_stored_tables(spark, scratch):
    people.consolidate_records(_frames(spark, HAND), scratch)
    normalize.normalize_people(spark, f"{scratch}/people_document", f"{scratch}/tables")
    ids = spark.createDataFrame([("P000001",), ("P999999",)], "id string")
    report = {r.table_name: tuple(r)[1:] for r in
              normalize.delete_stored_people(spark, f"{scratch}/tables", ids).collect()}
    assert report == {"person": (2, 1, 1), "spouse_of": (1, 1, 0), "parent_of": (0, 0, 0), "sibling_of": (0, 0, 0)}
    assert [r.id for r in spark.read.parquet(f"{scratch}/tables/person").collect()] == ["P000002"]
    assert spark.read.parquet(f"{scratch}/tables/spouse_of").isEmpty()
