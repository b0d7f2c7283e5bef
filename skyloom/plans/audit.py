"""Audits of the airline tables: rows that later jobs would lose or double, booking totals, and the timetable kept."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from skyloom.functions import day_start
from skyloom.operators.frontier import work_folder
from skyloom.operators.validity import join_valid_version, version_condition
from skyloom.sources.tables import Tables

AUDITED = {
    "airports": [], "seats": [], "routes": ["overlap"], "flights": ["no_version"], "bookings": ["no_ticket"],
    "tickets": ["no_booking"], "segments": ["no_ticket", "no_flight", "unpriced", "repeated"],
    "boarding_passes": ["no_segment", "repeated", "shared_seat", "wrong_seat"],
}
FROM_DAY, TO_DAY = date(2025, 6, 1), date(2025, 12, 1)


# ---------------------------------------------------------------- rows that break a rule

def overlapping_versions(routes: DataFrame) -> DataFrame:
    """Route versions that share an instant with another version of their route.

    In order of their start, a version overlaps an earlier one if any of those
    ends after it starts, and a later one if the next starts before it ends.
    """
    by_start = Window.partitionBy("route_no").orderBy("valid_from", "_end")
    earlier = by_start.rowsBetween(Window.unboundedPreceding, -1)
    end = F.coalesce("valid_to", F.lit("9999-12-31").cast("timestamp"))
    return (routes.withColumn("_end", end).where(F.col("valid_from") < F.col("_end"))
                  .withColumn("_before", F.max("_end").over(earlier))
                  .withColumn("_next", F.lead("valid_from").over(by_start))
                  .where((F.col("_before") > F.col("valid_from")) | (F.col("_next") < F.col("_end")))
                  .select(*routes.columns))


def surplus_copies(df: DataFrame) -> DataFrame:
    """Copies of equal rows beyond the first."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
              .withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col("_n")))).select(*df.columns))


def shared_seats(passes: DataFrame) -> DataFrame:
    """Boarding passes whose seat on the flight another ticket holds too."""
    seat = ["flight_id", "seat_no"]
    shared = passes.groupBy(*seat).agg(F.min("ticket_no").alias("_a"), F.max("ticket_no").alias("_b"))
    return passes.join(shared.where(F.col("_a") != F.col("_b")), seat, "left_semi")


def misplaced_seats(passes: DataFrame, flights: DataFrame, routes: DataFrame, seats: DataFrame) -> DataFrame:
    """Boarding passes for a seat that no airplane planned for their flight has."""
    airplanes = join_valid_version(flights.select("flight_id", "route_no", "scheduled_departure"),
                                   routes.select("route_no", "valid_from", "valid_to", "airplane_code"),
                                   key="route_no", at="scheduled_departure").select("flight_id", "airplane_code")
    real = (passes.select("flight_id", "seat_no").distinct().join(airplanes, "flight_id")
                  .join(seats, ["airplane_code", "seat_no"], "left_semi"))
    return passes.join(real, ["flight_id", "seat_no"], "left_anti")


def failing_rows(t: Tables) -> dict[tuple[str, str], DataFrame]:
    """Per table and rule, the rows that break it."""
    versions = t.routes.select(F.col("route_no").alias("_route"), "valid_from", "valid_to")
    valid = (F.col("route_no") == F.col("_route")) & version_condition(
        F.col("scheduled_departure"), F.col("valid_from"), F.col("valid_to"))
    return {
        ("routes", "overlap"): overlapping_versions(t.routes),
        ("flights", "no_version"): t.flights.join(versions, valid, "left_anti"),
        ("bookings", "no_ticket"): t.bookings.join(t.tickets, "book_ref", "left_anti"),
        ("tickets", "no_booking"): t.tickets.join(t.bookings, "book_ref", "left_anti"),
        ("segments", "no_ticket"): t.segments.join(t.tickets, "ticket_no", "left_anti"),
        ("segments", "no_flight"): t.segments.join(t.flights, "flight_id", "left_anti"),
        ("segments", "unpriced"): t.segments.where(F.col("price").isNull()),
        ("segments", "repeated"): surplus_copies(t.segments),
        ("boarding_passes", "no_segment"): t.boarding_passes.join(t.segments, ["ticket_no", "flight_id"], "left_anti"),
        ("boarding_passes", "repeated"): surplus_copies(t.boarding_passes),
        ("boarding_passes", "shared_seat"): shared_seats(t.boarding_passes),
        ("boarding_passes", "wrong_seat"): misplaced_seats(t.boarding_passes, t.flights, t.routes, t.seats),
    }


def audit_tables(t: Tables, quarantine: str) -> DataFrame:
    """Rows checked and failed per table and rule; every failing row is written to ``quarantine`` as JSON."""
    failing = [rows.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                           F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("row"))
               for (table, rule), rows in failing_rows(t).items()]
    reduce(DataFrame.unionByName, failing).write.parquet(quarantine)
    failed = (t.spark.read.parquet(quarantine).groupBy("table_name", "rule")
               .agg(F.count(F.lit(1)).alias("failed")))
    checked = [getattr(t, table).agg(F.count(F.lit(1)).alias("checked")).select(
        F.lit(table).alias("table_name"), F.explode(F.array(*map(F.lit, ["rows", *rules]))).alias("rule"), "checked")
        for table, rules in AUDITED.items()]
    return (reduce(DataFrame.unionByName, checked).join(failed, ["table_name", "rule"], "left")
            .select("table_name", "rule", "checked", F.coalesce("failed", F.lit(0)).cast("long").alias("failed")))


# ---------------------------------------------------------------- booking totals

def unbalanced_bookings(bookings: DataFrame, tickets: DataFrame, segments: DataFrame) -> DataFrame:
    """Bookings whose total differs from the prices of their distinct legs.

    Legs are summed per ticket before they meet the tickets, and tickets per
    booking before they meet the bookings.
    """
    legs = (segments.select("ticket_no", "flight_id", "fare_conditions", "price").distinct().groupBy("ticket_no")
                    .agg(F.count(F.lit(1)).alias("_legs"), F.count_if(F.col("price").isNull()).alias("_unpriced"),
                         F.sum("price").alias("_sum")))
    sold = (tickets.select("book_ref", "ticket_no").join(legs, "ticket_no", "left").groupBy("book_ref")
                   .agg(F.count(F.lit(1)).alias("tickets"), F.sum("_legs").alias("legs"),
                        F.sum("_unpriced").alias("unpriced"), F.sum("_sum").alias("_total")))
    legs_total = F.coalesce("_total", F.lit(0)).cast(DecimalType(18, 2))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tickets", "legs", "unpriced")]
    return (bookings.select("book_ref", "total_amount").join(sold, "book_ref", "left")
                    .select("book_ref", "total_amount", *counts, legs_total.alias("legs_total"))
                    .withColumn("difference", (F.col("total_amount") - F.col("legs_total")).cast(DecimalType(18, 2)))
                    .where(F.col("difference") != 0))


# ---------------------------------------------------------------- timetable

def _seconds_later(start: Column, seconds: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + seconds.cast("long") * 1_000_000)


def promised_departures(routes: DataFrame, from_day=FROM_DAY, to_day=TO_DAY) -> DataFrame:
    """(route_no, valid_from, departure) for every departure that a route version promises in [from_day, to_day)."""
    days = F.sequence(F.lit(from_day), F.date_sub(F.lit(to_day), 1))
    departure = _seconds_later(day_start(F.col("day"), "UTC"), F.col("scheduled_time_s"))
    return (routes.withColumn("day", F.explode(days))
                  .where(F.array_contains("days_of_week", F.weekday("day") + 1))
                  .withColumn("departure", departure)
                  .where(version_condition(F.col("departure"), F.col("valid_from"), F.col("valid_to")))
                  .select("route_no", "valid_from", "departure"))


def kept_timetable(routes: DataFrame, flights: DataFrame, from_day=FROM_DAY, to_day=TO_DAY) -> DataFrame:
    """Per route version: departures promised, flown, cancelled and missing, flights beyond them, and the mean delay.

    Promises and flights are stacked and grouped by departure, then by version,
    so neither side is joined to the other.
    """
    version = ["route_no", "valid_from"]
    start, end = (day_start(F.lit(d), "UTC") for d in (from_day, to_day))
    flown = join_valid_version(
        flights.where((F.col("scheduled_departure") >= start) & (F.col("scheduled_departure") < end)),
        routes.select(*version, "valid_to"), key="route_no", at="scheduled_departure")
    delay = F.unix_micros("actual_departure") - F.unix_micros("scheduled_departure")
    rows = (promised_departures(routes, from_day, to_day).withColumn("promise", F.lit(1))
            .unionByName(flown.select(*version, F.col("scheduled_departure").alias("departure"), F.lit(1).alias("flight"),
                                      (F.col("status") != "Cancelled").cast("int").alias("operated"),
                                      delay.alias("delay")), allowMissingColumns=True)
            .unionByName(routes.select(*version), allowMissingColumns=True))
    per_departure = rows.groupBy(*version, "departure").agg(
        F.max("promise").alias("promise"), F.count("flight").alias("flights"), F.max("operated").alias("operated"),
        F.sum("delay").alias("delay"), F.count("delay").alias("delayed"))
    promised = F.col("promise").isNotNull()
    return per_departure.groupBy(*version).agg(
        F.count("promise").alias("promised"),
        F.count_if(promised & (F.col("operated") == 1)).alias("flown"),
        F.count_if(promised & (F.col("operated") == 0)).alias("cancelled"),
        F.count_if(promised & (F.col("flights") == 0)).alias("missing"),
        F.sum(F.when(promised, 0).otherwise(F.col("flights"))).cast("long").alias("extra"),
        F.try_divide(F.sum("delay"), F.sum("delayed") * 1_000_000).alias("mean_delay_s"))


# ---------------------------------------------------------------- table-level entries

def sales_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_tables(Tables(spark, data_dir), f"{work_folder(spark, 'sales-audit')}/quarantine")


def booking_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return unbalanced_bookings(t.bookings, t.tickets, t.segments)


def timetable_fulfilment(spark: SparkSession, data_dir: str, from_day=FROM_DAY, to_day=TO_DAY) -> DataFrame:
    t = Tables(spark, data_dir)
    return kept_timetable(t.routes, t.flights, from_day, to_day)
