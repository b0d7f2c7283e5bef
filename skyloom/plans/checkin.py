"""Batch check-in, equal to serving the requests one at a time in request order.

Reasons, tested in order: 'Ticket not found' (no segment for the ticket and
flight), 'Already checked in' (a pass exists, or an earlier request of the
batch got one), 'No seats left' (no seat of the segment's class on the
flight's airplane is free of existing and earlier-issued passes).

Serving order only matters inside a (flight, class): the k-th first request
of a (ticket, flight) there gets the k-th free seat of that class in a seeded
hash order while seats last.  So the whole batch is a few joins and windows:

* first request per (ticket, flight)                    - window per ticket and flight;
* rank of the first requests per (flight, class)        - window per flight class;
* free seats ranked by ``md5(seed, flight, seat)``      - window per flight class;
* boarding number = the flight's largest number + rank  - window per flight over accepted rows.

Hash order is stable on retry, so a lost task re-derives the same seats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from skyloom.operators.frontier import work_folder
from skyloom.plans.pricing import flights_with_route
from skyloom.sources.tables import Tables

NOT_FOUND = "Ticket not found"
ALREADY = "Already checked in"
NO_SEATS = "No seats left"


def checkin_requests(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("kind") == "checkin").select("request_id", "ticket_no", "flight_id")


def seat_order(seed: int, flight, seat) -> F.Column:
    """Seeded pseudo-random seat order: md5 of seed, flight and seat."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), flight.cast("string"), seat))


def free_seats(flights: DataFrame, routes: DataFrame, seats: DataFrame, passes: DataFrame, seed: int) -> DataFrame:
    """(flight_id, fare_conditions, seat_no, seat_rank) of seats no existing pass holds."""
    planes = flights_with_route(flights.select("flight_id", "route_no", "scheduled_departure"), routes) \
        .select("flight_id", "airplane_code")
    seat_map = seats.select("airplane_code", "seat_no", "fare_conditions").dropDuplicates(["airplane_code", "seat_no"])
    held = passes.select("flight_id", "seat_no")
    free = planes.join(seat_map, "airplane_code").join(held, ["flight_id", "seat_no"], "left_anti")
    w = Window.partitionBy("flight_id", "fare_conditions").orderBy(seat_order(seed, F.col("flight_id"),
                                                                               F.col("seat_no")), "seat_no")
    return free.select("flight_id", "fare_conditions", "seat_no", F.row_number().over(w).alias("seat_rank"))


def check_in(requests: DataFrame, segments: DataFrame, passes: DataFrame, flights: DataFrame,
             routes: DataFrame, seats: DataFrame, seed: int = 0) -> DataFrame:
    """request_id, status, reason, seat_no, boarding_no for every check-in request.

    Only the legs, passes and seats of requested flights are looked at.
    """
    req = checkin_requests(requests)
    wanted = req.select("flight_id").distinct()
    segments, passes, flights = (df.join(wanted, "flight_id", "left_semi") for df in (segments, passes, flights))
    sold = segments.select("ticket_no", "flight_id", "fare_conditions").dropDuplicates(["ticket_no", "flight_id"])
    existing = passes.select("ticket_no", "flight_id").distinct().withColumn("_has_pass", F.lit(True))
    r = (req.join(sold, ["ticket_no", "flight_id"], "left")
            .join(existing, ["ticket_no", "flight_id"], "left")
            .withColumn("_first", F.row_number().over(
                Window.partitionBy("ticket_no", "flight_id").orderBy("request_id")) == 1))
    found = F.col("fare_conditions").isNotNull()
    has_pass = F.coalesce(F.col("_has_pass"), F.lit(False))
    cand = r.where(found & ~has_pass & F.col("_first"))
    cand = cand.withColumn("seat_rank", F.row_number().over(
        Window.partitionBy("flight_id", "fare_conditions").orderBy("request_id")))
    free = free_seats(flights, routes, seats, passes, seed)
    granted = cand.join(free, ["flight_id", "fare_conditions", "seat_rank"]).select(
        "request_id", "ticket_no", "flight_id", "seat_no")
    last_no = passes.groupBy("flight_id").agg(F.max("boarding_no").alias("_last"))
    granted = (granted.join(last_no, "flight_id", "left")
                      .withColumn("boarding_no", (F.coalesce(F.col("_last"), F.lit(0)) + F.row_number().over(
                          Window.partitionBy("flight_id").orderBy("request_id"))).cast(IntegerType()))
                      .select("request_id", "ticket_no", "flight_id", "seat_no", "boarding_no"))
    got_pass = granted.select("ticket_no", "flight_id", F.lit(True).alias("_granted"))
    out = (r.join(granted.select("request_id", "seat_no", "boarding_no"), "request_id", "left")
            .join(got_pass, ["ticket_no", "flight_id"], "left"))
    granted_here = F.col("seat_no").isNotNull()
    reason = (F.when(~found, F.lit(NOT_FOUND))
               .when(has_pass, F.lit(ALREADY))
               .when(granted_here, F.lit(None).cast(StringType()))
               .when(~F.col("_first") & F.coalesce(F.col("_granted"), F.lit(False)), F.lit(ALREADY))
               .otherwise(F.lit(NO_SEATS)))
    return out.select("request_id",
                      F.when(granted_here, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
                      reason.alias("reason"), "seat_no", "boarding_no")


def issued_passes(result: DataFrame, requests: DataFrame) -> DataFrame:
    """New boarding_passes rows for the accepted requests of a check-in result."""
    req = checkin_requests(requests)
    return (result.where(F.col("status") == "accepted").join(req, "request_id")
                  .select("ticket_no", "flight_id", "boarding_no", "seat_no"))


def run_check_in(spark: SparkSession, data_dir: str, warehouse: str, seed: int = 0) -> DataFrame:
    """Serve the batch and append the issued passes to ``warehouse``/boarding_passes."""
    t = Tables(spark, data_dir)
    result = check_in(t.service_requests, t.segments, t.boarding_passes, t.flights, t.routes, t.seats, seed)
    result.write.mode("overwrite").parquet(f"{warehouse}/check_in_results")
    result = spark.read.parquet(f"{warehouse}/check_in_results")
    issued_passes(result, t.service_requests).write.mode("append").parquet(f"{warehouse}/boarding_passes")
    return result


def check_in_batch(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Serve the batch in a fresh work folder and return its results as stored."""
    return run_check_in(spark, data_dir, work_folder(spark, "check-in"), seed)
