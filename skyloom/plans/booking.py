"""All-or-nothing multi-leg booking, equal to serving requests one at a time in
request_id order against the published price list.

A flight list that is null or holds null is an 'error'.  Else the legs are
checked in list order and the first fault counts: a leg with no published price
for (flight, booking class) is 'Flight F not available', a priced leg with no
capacity an 'error', and a leg whose sold count (distinct existing segments plus
legs of earlier accepted requests) has reached the class capacity is 'No seats
left on flight F'.  A list without such a fault is still an 'error' if it repeats a
flight.  An empty list is accepted and costs nothing.  A rejection consumes
nothing.

Capacity makes the serial order matter, so acceptance runs in rounds over the
pending requests.  For each leg, running counts in request order give, per
request, the seats taken by earlier *accepted* requests and the demand of
earlier *pending* ones:

* a request fits even if every earlier pending request is accepted -> accepted;
* a request does not fit even if none of them is -> rejected;
* the rest wait for the next round.

The earliest pending request is always decided, so the rounds end; in
practice they follow the longest chain of competing requests.  Reasons are
then read off the final accepted set.  Ticket numbers continue from the
largest existing one in request order (a distributed position scan); booking
references are base-36 hashes of the request, re-salted on collision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType

from skyloom.operators.frontier import cut, cut_counted, work_folder
from skyloom.operators.scan import positions_by_number
from skyloom.plans import pricing
from skyloom.plans.travel import sold_counts
from skyloom.sources.tables import Tables

AS_OF = pricing.AS_OF


def book_requests(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("kind") == "book").select(
        "request_id", "passenger_id", "passenger_name", "booking_class", "flight_ids")


def _legs(req: DataFrame, prices: DataFrame, sold: DataFrame) -> DataFrame:
    """One row per request leg with price, capacity, existing sold count and static failure."""
    legs = req.select("request_id", "booking_class",
                      F.posexplode(F.coalesce("flight_ids", F.array().cast("array<bigint>"))).alias("pos", "flight_id"))
    p = prices.select("flight_id", F.col("fare_conditions").alias("booking_class"), "recommended_price",
                      "class_capacity", F.lit(True).alias("_priced"))
    s = sold.select("flight_id", F.col("fare_conditions").alias("booking_class"), F.col("sold").alias("_existing"))
    legs = (legs.join(p, ["flight_id", "booking_class"], "left").join(s, ["flight_id", "booking_class"], "left")
                .withColumn("_existing", F.coalesce("_existing", F.lit(0)).cast(LongType())))
    static = (F.when(F.col("_priced").isNull(), F.concat(F.lit("Flight "), F.col("flight_id").cast("string"),
                                                          F.lit(" not available")))
               .when(F.col("class_capacity").isNull(), F.lit("error")))
    return legs.withColumn("_static", static)


def _request_checks(req: DataFrame) -> DataFrame:
    """What the flight list alone tells: it is unreadable, repeats a flight, or is empty."""
    ids = F.col("flight_ids")
    return req.select("request_id", (ids.isNull() | F.exists(ids, lambda x: x.isNull())).alias("_invalid"),
                      (F.size(F.array_distinct(ids)) < F.size(ids)).alias("_repeats"), (F.size(ids) == 0).alias("_empty"))


def _decide(legs: DataFrame) -> DataFrame:
    """(request_id) of the accepted requests, by capacity rounds over statically valid requests."""
    bad = legs.groupBy("request_id").agg(F.max(F.col("_static").isNotNull()).alias("_bad"))
    cand = cut(legs.join(bad.where(~F.col("_bad")), "request_id", "left_semi")
                   .select("request_id", "flight_id", "booking_class", "class_capacity", "_existing"))
    state = cut(cand.select("request_id").distinct().withColumn("_state", F.lit("pending")))
    w = (Window.partitionBy("flight_id", "booking_class").orderBy("request_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    while True:
        leg_state = cand.join(state.where(F.col("_state") != "rejected"), "request_id")
        leg_state = (leg_state
                     .withColumn("_acc_before", F.coalesce(F.sum((F.col("_state") == "accepted").cast("long")).over(w), F.lit(0)))
                     .withColumn("_pend_before", F.coalesce(F.sum((F.col("_state") == "pending").cast("long")).over(w), F.lit(0)))
                     .where(F.col("_state") == "pending"))
        per_req = leg_state.groupBy("request_id").agg(
            F.bool_and(F.col("_existing") + F.col("_acc_before") + F.col("_pend_before") < F.col("class_capacity"))
             .alias("_fits"),
            F.bool_or(F.col("_existing") + F.col("_acc_before") >= F.col("class_capacity")).alias("_doomed"))
        decided = per_req.where(F.col("_fits") | F.col("_doomed")).select(
            "request_id", F.when(F.col("_fits"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("_new"))
        decided, n_decided = cut_counted(decided)
        if n_decided == 0:  # the first pending request can always be decided, so none is left
            return state.where(F.col("_state") == "accepted").select("request_id")
        state = cut(state.join(decided, "request_id", "left")
                         .select("request_id", F.coalesce("_new", "_state").alias("_state")))


BASE36 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _code(request_id, salt) -> F.Column:
    """Six base-36 characters from a hash of the request and a salt."""
    h = F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit("book"), request_id.cast("string"),
                                              salt.cast("string")), 256), 1, 12), 16, 36)
    return F.upper(F.lpad(F.substring(F.lower(h), -6, 6), 6, "0"))


def _book_refs(accepted: DataFrame, existing_refs: DataFrame) -> DataFrame:
    """(request_id, book_ref) unique among themselves and against existing bookings."""
    taken = existing_refs.select(F.col("book_ref").alias("_ref"))
    todo = accepted.select("request_id").withColumn("_salt", F.lit(0))
    done = None
    while True:
        coded = todo.withColumn("book_ref", _code(F.col("request_id"), F.col("_salt")))
        clash_existing = coded.join(taken, coded["book_ref"] == taken["_ref"], "left_semi").select("request_id")
        dup = coded.groupBy("book_ref").agg(F.min("request_id").alias("_keep"))
        clash_new = coded.join(dup, "book_ref").where(F.col("request_id") != F.col("_keep")).select("request_id")
        clashes = cut(clash_existing.union(clash_new).distinct())
        ok = coded.join(clashes, "request_id", "left_anti").select("request_id", "book_ref")
        done = ok if done is None else done.unionByName(ok)
        done = cut(done)
        if clashes.isEmpty():
            return done
        taken = taken.union(ok.select(F.col("book_ref").alias("_ref")))
        todo = cut(clashes.join(coded.select("request_id", "_salt"), "request_id")
                          .withColumn("_salt", F.col("_salt") + 1))


def last_ticket_number(tickets: DataFrame) -> int:
    return tickets.agg(F.coalesce(F.max(F.col("ticket_no").cast(LongType())), F.lit(0))).first()[0]


def book(requests: DataFrame, prices: DataFrame, segments: DataFrame, tickets: DataFrame,
         bookings: DataFrame) -> DataFrame:
    """request_id, status, reason, book_ref, ticket_no, total_amount for every 'book' request."""
    return book_against(requests, prices, sold_counts(segments), last_ticket_number(tickets), bookings)


def book_against(requests: DataFrame, prices: DataFrame, sold: DataFrame, last_ticket: int,
                 bookings: DataFrame) -> DataFrame:
    """``book`` with the seats ``sold(flight_id, fare_conditions, sold)`` and the last ticket number known."""
    req = book_requests(requests)
    legs = cut(_legs(req, prices, sold))
    checks = _request_checks(req)
    valid_legs = legs.join(checks.where(~F.col("_invalid") & ~F.col("_repeats")), "request_id", "left_semi")
    accepted = cut(_decide(valid_legs).unionByName(checks.where("_empty").select("request_id")))
    acc = accepted.withColumn("_acc", F.lit(1))
    w = (Window.partitionBy("flight_id", "booking_class").orderBy("request_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    leg_view = (legs.join(acc, "request_id", "left")
                    .withColumn("_taken", F.coalesce(F.sum(F.coalesce("_acc", F.lit(0))).over(w), F.lit(0)))
                    .withColumn("_full", F.col("_existing") + F.col("_taken") >= F.col("class_capacity")))
    leg_reason = F.coalesce(F.col("_static"), F.when(F.col("_full"), F.concat(
        F.lit("No seats left on flight "), F.col("flight_id").cast("string"))))
    first_fail = (leg_view.where(leg_reason.isNotNull())
                          .groupBy("request_id").agg(F.min(F.struct("pos", leg_reason.alias("r"))).alias("_f"))
                          .select("request_id", F.col("_f.r").alias("_reason")))
    totals = legs.groupBy("request_id").agg(F.sum("recommended_price").cast(DecimalType(18, 2)).alias("_total"))
    numbered = positions_by_number(accepted, ["request_id"], "_pos")
    numbered = numbered.select("request_id", F.format_string("%013d", F.lit(last_ticket).cast(LongType()) + F.col("_pos"))
                               .alias("ticket_no"))
    refs = _book_refs(accepted, bookings)
    out = (req.select("request_id").join(checks, "request_id", "left")
              .join(acc, "request_id", "left").join(first_fail, "request_id", "left")
              .join(totals, "request_id", "left").join(numbered, "request_id", "left")
              .join(refs, "request_id", "left"))
    ok = F.col("_acc").isNotNull()
    return out.select(
        "request_id",
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        F.when(ok, F.lit(None).cast(StringType()))
         .when(F.col("_invalid"), F.lit("error"))
         .otherwise(F.coalesce("_reason", F.lit("error"))).alias("reason"),
        F.when(ok, F.col("book_ref")).alias("book_ref"),
        F.when(ok, F.col("ticket_no")).alias("ticket_no"),
        F.when(ok, F.coalesce("_total", F.lit(0).cast(DecimalType(18, 2)))).alias("total_amount"))


def new_rows(result: DataFrame, requests: DataFrame, prices: DataFrame, as_of=AS_OF) -> dict[str, DataFrame]:
    """bookings, tickets and segments rows to append for the accepted requests."""
    acc = result.where(F.col("status") == "accepted").join(book_requests(requests), "request_id")
    bookings = acc.select("book_ref", pricing.instant_lit(as_of).alias("book_date"),
                          F.col("total_amount").cast(DecimalType(12, 2)).alias("total_amount"))
    tickets = acc.select("ticket_no", "book_ref", "passenger_id", "passenger_name", F.lit(True).alias("outbound"))
    legs = acc.select("ticket_no", "booking_class", F.explode("flight_ids").alias("flight_id"))
    p = prices.select("flight_id", F.col("fare_conditions").alias("booking_class"), "recommended_price")
    segments = legs.join(p, ["flight_id", "booking_class"]).select(
        "ticket_no", "flight_id", F.col("booking_class").alias("fare_conditions"),
        F.col("recommended_price").alias("price"))
    return {"bookings": bookings, "tickets": tickets, "segments": segments}


def run_booking(spark: SparkSession, data_dir: str, warehouse: str, as_of=AS_OF) -> DataFrame:
    """Serve the batch, then append the new bookings, tickets and segments under ``warehouse``."""
    t = Tables(spark, data_dir)
    prices = cut(pricing.PricingRun(spark, data_dir, as_of).prices)
    result = book(t.service_requests, prices, t.segments, t.tickets, t.bookings)
    result.write.mode("overwrite").parquet(f"{warehouse}/booking_results")
    result = spark.read.parquet(f"{warehouse}/booking_results")
    for name, df in new_rows(result, t.service_requests, prices, as_of).items():
        df.write.mode("append").parquet(f"{warehouse}/{name}")
    return result


def booking_batch(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Serve the batch in a fresh work folder and return its results as stored."""
    return run_booking(spark, data_dir, work_folder(spark, "booking"), as_of)
