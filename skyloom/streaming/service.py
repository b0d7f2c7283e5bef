"""Check-in and booking served continuously from the request feed.

Each micro-batch runs the batch job (``plans.checkin`` / ``plans.booking``) on its
requests.  What it must know about earlier sales is kept as state in the output
folder: the base tables are counted once, when a stream starts for the first time,
and every micro-batch adds what it changed.

* Booking keeps the seats sold per flight and class, and the last ticket number.
  A micro-batch writes the new counts of the flights it sold; the latest count
  holds.
* Check-in keeps the issued passes, which say what seats are taken and what the
  last boarding number of a flight is.  They lie in buckets of flights, and a
  micro-batch reads only those of its own flights.

Results, new rows and state are written under ``epoch=<id>`` with overwrite, and
only smaller epochs are read, so a retried or restarted epoch replaces its own
output instead of adding to it: no request is served twice or lost.  Requests must
arrive in request_id order across micro-batches; inside one, order is restored by
the batch job.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from skyloom.operators.frontier import work_folder
from skyloom.plans import booking, checkin, pricing
from skyloom.plans.travel import sold_counts
from skyloom.sources.tables import Tables, path_exists, stream_parquet

REQUEST_SCHEMA = ("request_id long, kind string, submitted_at timestamp, from_point string, to_point string, "
                  "departure_date date, booking_class string, max_connections int, result_limit int, "
                  "passenger_id string, passenger_name string, flight_ids array<bigint>, ticket_no string, "
                  "flight_id long")
PASS_SCHEMA = "ticket_no string, flight_id long, boarding_no int, seat_no string, epoch int, bucket int"
SOLD_SCHEMA = "flight_id long, fare_conditions string, sold long, epoch int"
FIRST_STATE = -1
BUCKETS = 64


def _earlier(spark: SparkSession, path: str, epoch: int, like: DataFrame) -> DataFrame:
    """Rows written by epochs before ``epoch`` under ``path`` (empty when none)."""
    if not path_exists(spark, path):
        return like.limit(0)
    df = spark.read.schema(StructType([*like.schema, StructField("epoch", IntegerType())])).parquet(path)
    return df.where(F.col("epoch") < epoch).drop("epoch").select(*like.columns)


def _write(df: DataFrame, path: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def _missing(spark: SparkSession, path: str) -> bool:
    """Whether the first state under ``path`` has not been written as a whole."""
    return not path_exists(spark, f"{path}/epoch={FIRST_STATE}/_SUCCESS")


def _requests(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return stream_parquet(reader, source)


def _bucket(flight: str) -> Column:
    return F.pmod(F.xxhash64(flight), F.lit(BUCKETS)).cast("int")


def _write_passes(passes: DataFrame, path: str, epoch: int) -> None:
    (passes.select("ticket_no", "flight_id", "boarding_no", "seat_no").withColumn("bucket", _bucket("flight_id"))
           .repartition("bucket", F.pmod(F.xxhash64("ticket_no"), F.lit(8)))
           .write.partitionBy("bucket").mode("overwrite").parquet(f"{path}/epoch={epoch}"))


def start_check_in(spark: SparkSession, source: str, data_dir: str, out: str, checkpoint: str, seed: int = 0,
                   max_files: int | None = None) -> StreamingQuery:
    """Serve check-in requests under ``source``; results and passes are written under ``out``."""
    t = Tables(spark, data_dir)
    issued = f"{out}/boarding_passes"
    if _missing(spark, issued):
        _write_passes(t.boarding_passes, issued, FIRST_STATE)

    def serve(batch: DataFrame, epoch: int) -> None:
        asked = checkin.checkin_requests(batch).select(_bucket("flight_id").alias("b")).distinct()
        touched = [r["b"] for r in asked.collect()]  # at most BUCKETS
        passes = (spark.read.schema(PASS_SCHEMA).parquet(issued)
                       .where(F.col("bucket").isin(touched) & (F.col("epoch") < epoch)).drop("epoch", "bucket"))
        result = checkin.check_in(batch, t.segments, passes, t.flights, t.routes, t.seats, seed)
        _write(result, f"{out}/results", epoch)
        result = spark.read.parquet(f"{out}/results/epoch={epoch}")
        _write_passes(checkin.issued_passes(result, batch), issued, epoch)

    return (_requests(spark, source, max_files).writeStream.foreachBatch(serve)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def issued_by_stream(spark: SparkSession, out: str) -> DataFrame:
    """The boarding passes that a check-in stream has issued so far."""
    passes = spark.read.schema(PASS_SCHEMA).parquet(f"{out}/boarding_passes")
    return passes.where(F.col("epoch") > FIRST_STATE).drop("epoch", "bucket")


def start_booking(spark: SparkSession, source: str, data_dir: str, out: str, checkpoint: str,
                  as_of=pricing.AS_OF, max_files: int | None = None) -> StreamingQuery:
    """Serve booking requests under ``source``; results and new rows are written under ``out``."""
    t = Tables(spark, data_dir)
    prices_path, sold_path, number_path = f"{out}/_prices", f"{out}/_sold", f"{out}/_last_ticket"
    if _missing(spark, prices_path):
        _write(pricing.PricingRun(spark, data_dir, as_of).prices, prices_path, FIRST_STATE)
    if _missing(spark, sold_path):
        _write(sold_counts(t.segments), sold_path, FIRST_STATE)
    if _missing(spark, number_path):
        _write(spark.createDataFrame([(booking.last_ticket_number(t.tickets),)], "last long"), number_path, FIRST_STATE)
    refs = t.bookings.select("book_ref")

    def serve(batch: DataFrame, epoch: int) -> None:
        prices = spark.read.parquet(f"{prices_path}/epoch={FIRST_STATE}")
        wanted = booking.book_requests(batch).select(F.explode("flight_ids").alias("flight_id")).distinct()
        sold = (spark.read.schema(SOLD_SCHEMA).parquet(sold_path).where(F.col("epoch") < epoch)
                     .join(wanted, "flight_id", "left_semi").groupBy("flight_id", "fare_conditions")
                     .agg(F.max_by("sold", "epoch").alias("sold")))
        last = spark.read.parquet(number_path).where(F.col("epoch") < epoch).agg(F.max("last")).first()[0]
        taken = refs.unionByName(_earlier(spark, f"{out}/bookings", epoch, refs))
        _write(booking.book_against(batch, prices, sold, last, taken), f"{out}/results", epoch)
        result = spark.read.parquet(f"{out}/results/epoch={epoch}")
        for name, df in booking.new_rows(result, batch, prices, as_of).items():
            _write(df, f"{out}/{name}", epoch)
        added = (spark.read.parquet(f"{out}/segments/epoch={epoch}").groupBy("flight_id", "fare_conditions")
                      .agg(F.count(F.lit(1)).alias("added")))
        _write(added.join(sold, ["flight_id", "fare_conditions"], "left").select(
            "flight_id", "fare_conditions", (F.coalesce("sold", F.lit(0)) + F.col("added")).alias("sold")), sold_path, epoch)
        _write(result.agg(F.coalesce(F.max(F.col("ticket_no").cast("long")), F.lit(last)).alias("last")), number_path, epoch)

    return (_requests(spark, source, max_files).writeStream.foreachBatch(serve)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def results(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/results").drop("epoch")


def stream_check_in(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    work = work_folder(spark, "checkin-stream")
    start_check_in(spark, os.path.join(data_dir, "service_requests.parquet"), data_dir, f"{work}/out",
                   f"{work}/checkpoint", seed).awaitTermination()
    return results(spark, f"{work}/out")


def stream_booking(spark: SparkSession, data_dir: str, as_of=pricing.AS_OF) -> DataFrame:
    work = work_folder(spark, "booking-stream")
    start_booking(spark, os.path.join(data_dir, "service_requests.parquet"), data_dir, f"{work}/out",
                  f"{work}/checkpoint", as_of).awaitTermination()
    return results(spark, f"{work}/out")
