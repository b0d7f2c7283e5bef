"""Reports on sold legs: passengers without a seat, passengers on two flights at once, revenue of every airport pair.

A segments row that is delivered again counts once.  Nothing here gathers the
legs of one flight or one passenger in a task: positions within a flight come
from sorted ranges, overlaps from running totals of departures and arrivals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from skyloom.functions import day_in_zone
from skyloom.operators.frontier import cut
from skyloom.operators.scan import positions_in_groups, running_total
from skyloom.operators.validity import join_valid_version
from skyloom.plans.pricing import AS_OF, class_capacity, future_flights, operated, past_flights
from skyloom.plans.travel import distinct_segments
from skyloom.sources.tables import Tables

DAY_MICROS = 86_400_000_000
VERSION = ["departure_airport", "arrival_airport", "airplane_code"]


def with_latest_version(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Flights with the route version valid at departure; of several, the one that began last."""
    versions = routes.select("route_no", "valid_from", "valid_to", *VERSION)
    found = join_valid_version(flights.select("flight_id", "route_no", "scheduled_departure"), versions,
                               key="route_no", at="scheduled_departure")
    return (found.groupBy("flight_id", "scheduled_departure")
                 .agg(F.max_by(F.struct(*VERSION), "valid_from").alias("v"))
                 .select("flight_id", "scheduled_departure", "v.*"))


def legs_without_seat(segments: DataFrame, tickets: DataFrame, bookings: DataFrame, planes: DataFrame,
                      seats: DataFrame) -> DataFrame:
    """Legs that were sold when their flight's class was already full.

    ``planes`` gives the ``airplane_code`` of every flight to look at.  Seats go
    to the earliest bookings; legs without a known booking come last.  Only
    classes with more legs than seats are put in order.
    """
    legs = distinct_segments(segments).join(planes.select("flight_id"), "flight_id", "left_semi")
    group = ["flight_id", "fare_conditions"]
    capacity = F.coalesce("capacity", F.lit(0)).cast(LongType())
    full = (legs.groupBy(*group).agg(F.count(F.lit(1)).alias("sold")).join(planes, "flight_id")
                .join(class_capacity(seats), ["airplane_code", "fare_conditions"], "left")
                .select(*group, "sold", capacity.alias("capacity")).where(F.col("sold") > F.col("capacity")))
    booked = tickets.select("ticket_no", "book_ref").join(
        bookings.select("book_ref", "book_date"), "book_ref", "left")
    crowded = (legs.select(*group, "ticket_no").join(full.drop("sold"), group)
                   .join(booked, "ticket_no", "left")
                   .withColumn("known_ref", F.when(F.col("book_date").isNotNull(), F.col("book_ref"))))
    order = [F.col("book_date").asc_nulls_last(), F.col("known_ref").asc_nulls_last(), F.col("ticket_no").asc()]
    return (positions_in_groups(crowded, group, order, "position").where(F.col("position") > F.col("capacity"))
            .select(*group, "ticket_no", "book_ref", "capacity", "position"))


def _busy_passengers(legs: DataFrame) -> DataFrame:
    """Passengers with two legs that touch one UTC day or with a flight over more than two days; no others can have a clash."""
    first, last = (F.floor(F.col(at) / DAY_MICROS) for at in ("leaves", "lands"))
    long = F.coalesce(last - first > 1, F.lit(False))
    return (legs.select("passenger_id", long.alias("long"), F.explode(F.array_distinct(F.array(first, last))).alias("day"))
                .groupBy("passenger_id", "day").agg(F.count(F.lit(1)).alias("legs"), F.max("long").alias("long"))
                .where((F.col("legs") > 1) | F.col("long")).select("passenger_id").distinct())


def clashing_legs(segments: DataFrame, tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Legs of passengers who cannot take them all, with the number of legs that each one clashes with.

    The flights that overlap one are those that depart before it arrives, less
    those that have arrived by the time it departs, so no pair of legs is built.
    A flight that doesn't arrive later than it departs clashes with itself only.
    Only passengers with two legs on one day, or a flight over more than two days,
    are looked at that closely.
    """
    times = operated(flights).select("flight_id", F.unix_micros("scheduled_departure").alias("leaves"),
                                     F.unix_micros("scheduled_arrival").alias("lands"))
    legs = cut(segments.select("ticket_no", "flight_id").repartition("ticket_no").distinct()
               .join(tickets.select("ticket_no", "passenger_id"), "ticket_no").join(times, "flight_id"))
    legs = cut(legs.join(_busy_passengers(legs), "passenger_id", "left_semi"))
    held = legs.groupBy("passenger_id", "flight_id", "leaves", "lands").agg(F.count(F.lit(1)).alias("legs"))

    def event(at: str, departed: Column, arrived: Column) -> Column:
        return F.struct(F.col(at).alias("at"), departed.alias("departed"), arrived.alias("arrived"))

    none, some = F.lit(0).cast(LongType()), F.col("legs")
    events = (held.where(F.col("leaves") < F.col("lands"))
                  .select("passenger_id", F.explode(F.array(event("leaves", some, none), event("lands", none, some))).alias("e"))
                  .groupBy("passenger_id", "e.at").agg(F.sum("e.departed").alias("departed"), F.sum("e.arrived").alias("arrived")))
    for change in ("departed", "arrived"):
        events = running_total(events, ["passenger_id"], "at", change, f"{change}_by", bucket_width=DAY_MICROS)
    landed = events.select("passenger_id", F.col("at").alias("leaves"), "arrived_by")
    left = events.select("passenger_id", F.col("at").alias("lands"),
                         (F.col("departed_by") - F.col("departed")).alias("departed_before"))
    others = F.when(F.col("leaves") < F.col("lands"), F.col("departed_before") - F.col("arrived_by")).otherwise(some) - 1
    counted = (held.join(landed, ["passenger_id", "leaves"], "left").join(left, ["passenger_id", "lands"], "left")
                   .select("passenger_id", "flight_id", others.alias("clashes"), (some - 1).alias("same_flight"))
                   .where(F.col("clashes") > 0))
    return (legs.select("passenger_id", "ticket_no", "flight_id").join(counted, ["passenger_id", "flight_id"])
                .select("passenger_id", "ticket_no", "flight_id", "clashes", "same_flight"))


def revenue_by_month(segments: DataFrame, flown: DataFrame, seats: DataFrame) -> DataFrame:
    """Flights, seats, tickets, revenue and load of every month and directed airport pair.

    ``flown`` holds flights with their route version.  Sales are summed per
    flight before they meet it, and flights that sold nothing count too.
    """
    sold = (distinct_segments(segments).groupBy("flight_id")
            .agg(F.count(F.lit(1)).alias("tickets"), F.sum("price").alias("revenue")))
    sizes = seats.groupBy("airplane_code").agg(F.count(F.lit(1)).alias("seats"))
    month = F.trunc(day_in_zone(F.col("scheduled_departure"), "UTC"), "month")

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    return (flown.join(sizes, "airplane_code", "left").join(sold, "flight_id", "left")
            .groupBy(month.alias("month"), "departure_airport", "arrival_airport")
            .agg(F.count(F.lit(1)).alias("flights"), total("seats").alias("seats"), total("tickets").alias("tickets"),
                 total("revenue").cast(DecimalType(18, 2)).alias("revenue"))
            .withColumn("load", F.try_divide(F.col("tickets").cast("double"), F.col("seats").cast("double"))))


def oversold_legs(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Passengers on upcoming flights who have no seat."""
    t = Tables(spark, data_dir)
    planes = with_latest_version(future_flights(t.flights, as_of), t.routes).select("flight_id", "airplane_code")
    return legs_without_seat(t.segments, t.tickets, t.bookings, planes, t.seats)


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers who hold tickets for flights that overlap in time."""
    t = Tables(spark, data_dir)
    return clashing_legs(t.segments, t.tickets, t.flights)


def route_revenue(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Monthly revenue and seat load of every flown airport pair."""
    t = Tables(spark, data_dir)
    return revenue_by_month(t.segments, with_latest_version(past_flights(t.flights, as_of), t.routes), t.seats)
