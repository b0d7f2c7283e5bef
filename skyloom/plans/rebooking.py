"""New flights for the passengers of cancelled flights.

A stranded leg takes a seat on the first later flight that is still on offer in its
market (class and airport pair), has a seat left and is not on the ticket already.
Legs are served by the departure they lost, then flight, then ticket.  Everybody
prefers the earliest flight, and everybody is served in the same order, so the
serial result can be found by letting legs apply and flights choose:

* every leg applies to a flight; a flight keeps the legs that are served first, at
  most one per ticket and as many as it has seats, and turns the others away;
* a leg that is turned away applies to the next flight, where it may take the place
  of legs that are served later.  The rounds end when nobody is turned away.

Legs do not start with the first flight but with the first one that could have a
seat for them.  Most legs can take any flight of their market; were they alone, each
would get the seat after the one before it, or the first seat that leaves later
than its lost flight, whichever comes later.  A running maximum gives these seats
at once.  What is left to the rounds are tickets with several legs in a market.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from skyloom.functions import instant_lit
from skyloom.operators.frontier import cut
from skyloom.plans import pricing, travel
from skyloom.sources.tables import Tables

MARKET = ["fare_conditions", "departure_airport", "arrival_airport"]
LEG = ["ticket_no", "flight_id"]
TURN = ["lost_departure", "flight_id", "ticket_no"]


def stranded_legs(segments: DataFrame, flights: DataFrame, routes: DataFrame, as_of=pricing.AS_OF) -> DataFrame:
    """Distinct legs on flights cancelled since ``as_of``; their airports are null where no route version is valid."""
    gone = flights.where((F.col("status") == "Cancelled") & (F.col("scheduled_departure") >= instant_lit(as_of)))
    airports = pricing.flights_with_route(gone, routes).select("flight_id", "departure_airport", "arrival_airport")
    legs = segments.select(*LEG, "fare_conditions").dropDuplicates(LEG)
    return (legs.join(gone.select("flight_id", F.col("scheduled_departure").alias("lost_departure")), "flight_id")
                .join(airports, "flight_id", "left"))


def _ranked_offers(offers: DataFrame) -> DataFrame:
    """Offers with their place in the market and the number of seats on the flights before them."""
    order = Window.partitionBy(*MARKET).orderBy("scheduled_departure", "flight_id")
    before = F.sum("free_seats").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return offers.select(*MARKET, F.col("flight_id").alias("new_flight_id"), F.col("scheduled_departure").alias("new_departure"),
                         "free_seats", F.row_number().over(order).alias("place"),
                         F.coalesce(before, F.lit(0)).alias("seats_before"))


def _last_offer_before(legs: DataFrame, offers: DataFrame, mark: Column, offer_mark: Column, out: dict[str, Column]) -> DataFrame:
    """Add to each leg what the last offer of its market with ``offer_mark`` <= ``mark`` says; null if there is none."""
    told = F.struct(*(c.alias(k) for k, c in out.items()))
    events = (legs.select(*MARKET, mark.alias("_mark"), F.struct(*legs.columns).alias("_leg"), F.lit(1).alias("_kind"))
                  .unionByName(offers.select(*MARKET, offer_mark.alias("_mark"), told.alias("_told"), F.lit(0).alias("_kind")),
                               allowMissingColumns=True))
    so_far = Window.partitionBy(*MARKET).orderBy("_mark", "_kind", "_told").rowsBetween(Window.unboundedPreceding, 0)
    return (events.withColumn("_last", F.last("_told", ignorenulls=True).over(so_far)).where("_kind = 1")
                  .select("_leg.*", *(F.col(f"_last.{k}").alias(k) for k in out)))


def _first_choices(legs: DataFrame, offers: DataFrame, barred: DataFrame) -> DataFrame:
    """Legs with the ``place`` of the first offer that could have a seat for them."""
    rows = _last_offer_before(legs, offers, F.col("lost_departure"), F.col("new_departure"),
                              {"_seats": F.col("seats_before") + F.col("free_seats")})
    rows = rows.withColumn("_seat", F.coalesce("_seats", F.lit(0))).drop("_seats")
    # tickets that other legs may keep from a flight do not count as rivals
    hindered = barred.join(offers, "new_flight_id").select("ticket_no", *MARKET).unionByName(
        legs.groupBy("ticket_no", *MARKET).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("ticket_no", *MARKET))
    rows = rows.join(hindered.distinct().withColumn("_hindered", F.lit(True)), ["ticket_no", *MARKET], "left")
    rival = F.col("_hindered").isNull()
    earlier = Window.partitionBy(*MARKET).orderBy(*TURN).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_rivals", F.coalesce(F.sum(rival.cast("long")).over(earlier), F.lit(0)))
    taken = F.max(F.when(rival, F.col("_seat") - F.col("_rivals"))).over(earlier)
    rows = rows.withColumn("_seat", F.greatest("_seat", taken + F.col("_rivals"))).drop("_rivals", "_hindered")
    found = _last_offer_before(rows, offers, F.col("_seat"), F.col("seats_before"),
                               {"place": F.col("place"), "_end": F.col("seats_before") + F.col("free_seats")})
    full = F.col("_seat") >= F.col("_end")
    return found.withColumn("place", F.col("place") + full.cast("int")).drop("_seat", "_end")


def _applied(legs: DataFrame, ranked: DataFrame, barred: DataFrame) -> DataFrame:
    """The legs that get a seat, with their flight, when ``barred(ticket_no, flight_id, new_flight_id)`` is ruled out."""
    placed = _first_choices(legs, ranked, barred)
    while True:
        asked = (placed.join(ranked, [*MARKET, "place"])
                       .join(barred.withColumn("_barred", F.lit(True)), [*LEG, "new_flight_id"], "left"))
        first = F.row_number().over(Window.partitionBy(*MARKET, "place", "ticket_no").orderBy("_barred", *TURN)) == 1
        asked = asked.withColumn("_first", F.col("_barred").isNull() & first)
        asked = asked.withColumn("_rank", F.sum(F.col("_first").cast("int")).over(
            Window.partitionBy(*MARKET, "place").orderBy(*TURN).rowsBetween(Window.unboundedPreceding, 0)))
        away = ~F.col("_first") | (F.col("_rank") > F.col("free_seats"))
        seen = Observation()
        asked = cut(asked.withColumn("_away", away).observe(seen, F.count_if("_away").alias("away")))
        if seen.get["away"] == 0:
            return asked
        placed = asked.select(*legs.columns, (F.col("place") + F.col("_away").cast("int")).alias("place"))


def rebook(segments: DataFrame, flights: DataFrame, routes: DataFrame, offers: DataFrame, as_of=pricing.AS_OF) -> DataFrame:
    """ticket_no, flight_id, fare_conditions, new_flight_id and new_departure (null if no flight fits) per stranded leg.

    Classes are served side by side.  Where a ticket has lost legs in several, what
    an earlier leg gets is ruled out for the later ones and the classes are served
    again, until nothing changes.
    """
    stranded = cut(stranded_legs(segments, flights, routes, as_of))
    ranked = cut(_ranked_offers(offers))
    sold = segments.select("ticket_no", F.col("flight_id").alias("new_flight_id"))
    sold = cut(stranded.select(*LEG).join(sold, "ticket_no").distinct())
    barred, before = sold, (0, None)
    while True:
        given = _applied(stranded.where(F.col("departure_airport").isNotNull()), ranked, barred)
        got = given.select("ticket_no", "fare_conditions", "new_flight_id", F.struct(*TURN).alias("turn"))
        other = got.select("ticket_no", F.col("fare_conditions").alias("_class"), F.col("turn").alias("_turn"), "new_flight_id")
        later = stranded.select(*LEG, "fare_conditions", F.struct(*TURN).alias("turn")).join(other, "ticket_no").where(
            (F.col("fare_conditions") != F.col("_class")) & (F.col("_turn") < F.col("turn")))
        later = cut(later.select(*LEG, "new_flight_id").distinct())
        now = tuple(later.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*later.columns).cast("decimal(38,0)"))).first())
        if now == before:
            return stranded.select(*LEG, "fare_conditions").join(given.select(*LEG, "new_flight_id", "new_departure"), LEG, "left")
        barred, before = sold.unionByName(later).distinct(), now


def cancelled_flight_rebooking(spark: SparkSession, data_dir: str, as_of=pricing.AS_OF) -> DataFrame:
    """New flights for everybody on a flight that has been cancelled since ``as_of``."""
    t = Tables(spark, data_dir)
    offers = travel.offers(pricing.PricingRun(spark, data_dir, as_of).prices, t.segments)
    return rebook(t.segments, t.flights, t.routes, offers, as_of)
