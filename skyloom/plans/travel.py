"""Travel queries: directories, timetables, bookings, occupancy and offers.

Most reports are read over the *published price list* (``pricing``), i.e.
future, non-cancelled flight classes that a rule prices.  Sold seats are
counted from de-duplicated segments with a partial aggregation, so a charter
flight that holds a large share of all segments is reduced map-side before its
shuffle.  Lookups by a single key are plain filters that Parquet pushdown
turns into row-group skipping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from skyloom.functions import clock_text, day_in_zone, route_label
from skyloom.operators.spread import spread, tasks_for
from skyloom.plans import pricing
from skyloom.sources.tables import Tables

AS_OF = pricing.AS_OF


# ---------------------------------------------------------------- directories

def airport_directory(airports: DataFrame, lang: str = "en") -> DataFrame:
    """Code with the name and city in one language ('en' or 'ru'); missing translations stay null."""
    if lang not in ("en", "ru"):
        raise ValueError("lang must be 'en' or 'ru'")
    return airports.select("airport_code",
                           F.col("airport_name")[lang].alias("airport_name"),
                           F.col("city")[lang].alias("city"))


def cities(airports: DataFrame) -> DataFrame:
    """Distinct (en, ru) city pairs."""
    return airports.select(F.col("city.en").alias("city_en"), F.col("city.ru").alias("city_ru")).distinct()


def airports_named_city(airports: DataFrame, city_name: str) -> DataFrame:
    """Airports whose city equals ``city_name`` exactly in either language."""
    return (airports.where((F.col("city.en") == F.lit(city_name)) | (F.col("city.ru") == F.lit(city_name)))
                    .select("airport_code", F.col("airport_name.en").alias("name_en"),
                            F.col("airport_name.ru").alias("name_ru")))


def inbound(routes: DataFrame, airport: str | None = None) -> DataFrame:
    """Arrivals per route version; arrival clock time wraps past midnight."""
    out = routes.select(F.col("arrival_airport").alias("airport_code"), "route_no", "valid_from",
                        "days_of_week",
                        clock_text(F.col("scheduled_time_s") + F.col("duration_s")).alias("arrival_time"),
                        F.col("departure_airport").alias("origin"))
    if airport is not None:
        out = out.where(F.col("airport_code") == F.upper(F.lit(airport)))
    return out


def outbound(routes: DataFrame, airport: str | None = None) -> DataFrame:
    """Departures per route version."""
    out = routes.select(F.col("departure_airport").alias("airport_code"), "route_no", "valid_from",
                        "days_of_week", clock_text(F.col("scheduled_time_s")).alias("departure_time"),
                        F.col("arrival_airport").alias("destination"))
    if airport is not None:
        out = out.where(F.col("airport_code") == F.upper(F.lit(airport)))
    return out


def versions_between(routes: DataFrame, src: str, dst: str) -> DataFrame:
    """Every timetable version from ``src`` to ``dst`` (one direction), all columns."""
    return routes.where((F.col("departure_airport") == F.lit(src)) & (F.col("arrival_airport") == F.lit(dst)))


# ---------------------------------------------------------------- bookings and passes

def distinct_segments(segments: DataFrame) -> DataFrame:
    """Every segment once; they are dealt out by whole row, to a number of tasks that follows the table."""
    columns = ["ticket_no", "flight_id", "fare_conditions", "price"]
    return spread(segments.select(*columns), tasks_for(segments.count(), segments), *columns).dropDuplicates()


def distinct_passes(passes: DataFrame) -> DataFrame:
    return passes.select("ticket_no", "flight_id", "boarding_no", "seat_no").dropDuplicates()


def tickets_of_bookings(bookings: DataFrame, tickets: DataFrame) -> DataFrame:
    return (tickets.join(bookings.select("book_ref"), "book_ref", "left_semi")
                   .select("book_ref", "ticket_no", "passenger_name"))


def published_legs(segments: DataFrame, prices: DataFrame) -> DataFrame:
    """Distinct segments of published flight classes, with the published route and departure."""
    p = prices.select("flight_id", "fare_conditions", "departure_airport", "arrival_airport",
                      "scheduled_departure")
    return distinct_segments(segments).join(p, ["flight_id", "fare_conditions"])


def itinerary(tickets: DataFrame, segments: DataFrame, prices: DataFrame) -> DataFrame:
    """Each ticket's published legs labelled 'A -> B'; the rows of a booking stand together, by departure."""
    legs = published_legs(segments, prices)
    return (tickets.select("ticket_no", "book_ref", "passenger_name").join(legs, "ticket_no")
                   .select("book_ref", "passenger_name", "ticket_no", "flight_id",
                           route_label(F.col("departure_airport"), F.col("arrival_airport")).alias("route"),
                           "scheduled_departure")
                   .repartition("book_ref")
                   .sortWithinPartitions("book_ref", "scheduled_departure", "ticket_no", "flight_id"))


def boarding_with_details(passes: DataFrame, tickets: DataFrame, segments: DataFrame,
                          prices: DataFrame) -> DataFrame:
    """Passes with passenger and route; the class is the one the ticket was sold in."""
    sold_class = segments.select("ticket_no", "flight_id", "fare_conditions").dropDuplicates(
        ["ticket_no", "flight_id"])
    p = prices.select("flight_id", "fare_conditions", "departure_airport", "arrival_airport",
                      "scheduled_departure")
    return (distinct_passes(passes)
            .join(tickets.select("ticket_no", "passenger_name"), "ticket_no")
            .join(sold_class, ["ticket_no", "flight_id"])
            .join(p, ["flight_id", "fare_conditions"])
            .select("passenger_name", "ticket_no", "flight_id", "seat_no", "boarding_no",
                    route_label(F.col("departure_airport"), F.col("arrival_airport")).alias("route"),
                    "scheduled_departure"))


def pass_lookup(passes: DataFrame, ticket_no: str, flight_id: int) -> DataFrame:
    return distinct_passes(passes.where((F.col("ticket_no") == F.lit(ticket_no))
                                        & (F.col("flight_id") == F.lit(flight_id)))) \
        .select("ticket_no", "flight_id", "boarding_no", "seat_no")


def manifest(passes: DataFrame, flight_id: int) -> DataFrame:
    """Passes of one flight by seat text ('10A' before '2A'), then ticket."""
    return (distinct_passes(passes.where(F.col("flight_id") == F.lit(flight_id)))
            .select("seat_no", "ticket_no", "boarding_no")
            .orderBy("seat_no", "ticket_no"))


# ---------------------------------------------------------------- occupancy and offers

def sold_counts(segments: DataFrame) -> DataFrame:
    """Distinct segments (priced or not) per flight and class."""
    return (distinct_segments(segments).groupBy("flight_id", "fare_conditions")
                                       .agg(F.count(F.lit(1)).alias("sold")))


def occupancy(prices: DataFrame, segments: DataFrame) -> DataFrame:
    """Sold seats beside capacity per published flight class; available when sold < capacity."""
    sold = F.coalesce(F.col("sold"), F.lit(0)).cast(LongType())
    return (prices.join(sold_counts(segments), ["flight_id", "fare_conditions"], "left")
                  .select(*prices.columns, sold.alias("sold"))
                  .withColumn("free_seats", F.col("class_capacity") - F.col("sold"))
                  .withColumn("available", F.coalesce(F.col("sold") < F.col("class_capacity"), F.lit(False))))


def occupancy_report(prices: DataFrame, segments: DataFrame) -> DataFrame:
    return occupancy(prices, segments).select("flight_id", "fare_conditions", "class_capacity", "sold",
                                              "free_seats", "available")


def most_free_seats(prices: DataFrame, segments: DataFrame, k: int = 10) -> DataFrame:
    return (occupancy(prices, segments).where(F.col("free_seats") > 0)
            .orderBy(F.col("free_seats").desc(), "flight_id", "fare_conditions")
            .limit(k)
            .select("flight_id", "scheduled_departure", "departure_airport", "arrival_airport",
                    "free_seats", "fare_conditions"))


def offers(prices: DataFrame, segments: DataFrame) -> DataFrame:
    """Published flight classes that still have a seat to sell, with price and free seats."""
    return (occupancy(prices, segments).where(F.col("available"))
            .select("flight_id", "fare_conditions", "departure_airport", "arrival_airport",
                    "scheduled_departure", "recommended_price", "free_seats"))


def days_by_offers(prices: DataFrame, k: int = 10, tz: str = "UTC") -> DataFrame:
    """Departure dates (in zone ``tz``) with the most published flight-class rows."""
    day = day_in_zone(F.col("scheduled_departure"), tz)
    return (prices.groupBy(day.alias("day")).agg(F.count(F.lit(1)).cast(LongType()).alias("flights_count"))
                  .orderBy(F.col("flights_count").desc(), "day").limit(k))


def earliest_fares(prices: DataFrame, src: str, dst: str, k: int = 20) -> DataFrame:
    return (prices.where((F.col("departure_airport") == F.lit(src)) & (F.col("arrival_airport") == F.lit(dst)))
                  .orderBy("scheduled_departure", "flight_id", "fare_conditions").limit(k)
                  .select("flight_id", "scheduled_departure", "departure_airport", "arrival_airport",
                          "fare_conditions", "recommended_price"))


def unheld_seats(flights: DataFrame, routes: DataFrame, seats: DataFrame, passes: DataFrame,
                 as_of=AS_OF) -> DataFrame:
    """For each upcoming flight, the seats of its airplane that no boarding pass holds."""
    fut = pricing.flights_with_route(pricing.future_flights(flights, as_of).select(
        "flight_id", "route_no", "scheduled_departure", "status"), routes).select("flight_id", "airplane_code")
    seat_map = seats.select("airplane_code", "seat_no", "fare_conditions").dropDuplicates(
        ["airplane_code", "seat_no"])
    held = passes.select("flight_id", "seat_no")
    return (fut.join(seat_map, "airplane_code")
               .join(held, ["flight_id", "seat_no"], "left_anti")
               .select("flight_id", "seat_no", "fare_conditions"))


# ---------------------------------------------------------------- table-level entries

def list_airports(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    return airport_directory(Tables(spark, data_dir).airports, lang)


def list_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return cities(Tables(spark, data_dir).airports)


def airports_in_city(spark: SparkSession, data_dir: str, city_name: str = "Minrin") -> DataFrame:
    return airports_named_city(Tables(spark, data_dir).airports, city_name)


def inbound_schedule(spark: SparkSession, data_dir: str, airport: str | None = None) -> DataFrame:
    return inbound(Tables(spark, data_dir).routes, airport)


def outbound_schedule(spark: SparkSession, data_dir: str, airport: str | None = None) -> DataFrame:
    return outbound(Tables(spark, data_dir).routes, airport)


def route_versions(spark: SparkSession, data_dir: str, src: str = "MGM", dst: str = "DUV") -> DataFrame:
    return versions_between(Tables(spark, data_dir).routes, src, dst)


def booking_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return tickets_of_bookings(t.bookings, t.tickets)


def ticket_segments(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    prices = pricing.PricingRun(spark, data_dir, as_of).prices
    return published_legs(t.segments, prices).select(
        "ticket_no", "flight_id", "fare_conditions", "price", "departure_airport", "arrival_airport",
        "scheduled_departure")


def booking_itinerary(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return itinerary(t.tickets, t.segments, pricing.PricingRun(spark, data_dir, as_of).prices)


def boarding_details(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return boarding_with_details(t.boarding_passes, t.tickets, t.segments,
                                 pricing.PricingRun(spark, data_dir, as_of).prices)


def boarding_pass_lookup(spark: SparkSession, data_dir: str, ticket_no: str = "0000432001691",
                         flight_id: int = 1) -> DataFrame:
    return pass_lookup(Tables(spark, data_dir).boarding_passes, ticket_no, flight_id)


def flight_manifest(spark: SparkSession, data_dir: str, flight_id: int = 1) -> DataFrame:
    return manifest(Tables(spark, data_dir).boarding_passes, flight_id)


def seat_occupancy(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return occupancy_report(pricing.PricingRun(spark, data_dir, as_of).prices, Tables(spark, data_dir).segments)


def top_free_seats(spark: SparkSession, data_dir: str, k: int = 10, as_of=AS_OF) -> DataFrame:
    return most_free_seats(pricing.PricingRun(spark, data_dir, as_of).prices, Tables(spark, data_dir).segments, k)


def offer_board(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return offers(pricing.PricingRun(spark, data_dir, as_of).prices, Tables(spark, data_dir).segments)


def busiest_days(spark: SparkSession, data_dir: str, k: int = 10, tz: str = "UTC", as_of=AS_OF) -> DataFrame:
    return days_by_offers(pricing.PricingRun(spark, data_dir, as_of).prices, k, tz)


def pair_prices(spark: SparkSession, data_dir: str, src: str = "VLD", dst: str = "NIW", k: int = 20,
                as_of=AS_OF) -> DataFrame:
    return earliest_fares(pricing.PricingRun(spark, data_dir, as_of).prices, src, dst, k)


def free_seat_map(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return unheld_seats(t.flights, t.routes, t.seats, t.boarding_passes, as_of)
