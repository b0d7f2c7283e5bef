"""Itinerary search: every search request answered with time-respecting
multi-leg paths that still have seats, ranked by connections then price.

Legs are the offer board (published, bookable flight classes) of the
request's class with the flight's scheduled arrival.  A point names airport A
when A equals the upper-cased point or A's city (either language) equals the
point exactly.  The first leg leaves an origin airport within the requested
day in zone ``tz``; each next leg leaves the previous arrival airport strictly
more than one hour after the scheduled arrival (no upper bound); no airport
repeats.  A path ending at a destination airport qualifies; legs are added
while connections < max_connections (null means 5).

Requests that ask for the same airports, day and class are searched once.  The
search goes level by level, one leg at a time, and drops paths that cannot be in
the answer:

* a search retires once its levels give ``limit`` results, because paths with fewer
  connections always rank first;
* the last two legs are chosen airport by airport before any flight is looked up: the
  lowest fares between airports tell what a way to a destination costs at least.  The
  cheapest ways are flown first (``_price_bound``); if they give enough results, ways
  that cost more than these are left out;
* a path goes on only if it has not been at every destination, and arrives before the
  last departure that can still lead to one in the legs left (``_onward``, from a small
  table of airport pairs);
* paths that have visited the same airports and end with the same flight can go
  on in the same ways, so only the cheapest ``limit`` of them are kept.

Each level is checkpointed.  Per request, the first ``limit`` results by
connections, total price and flight list are returned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from skyloom.functions import day_start
from skyloom.operators.frontier import cut, cut_counted
from skyloom.plans import pricing, travel
from skyloom.sources.tables import Tables

DEFAULT_MAX_CONNECTIONS = 5
DEFAULT_LIMIT = 50
LAYOVER_HOURS = 1
DAY_SECONDS = 86_400
CHANGED_BY_LEG = {"flight_ids", "airports", "at", "arrived", "total_price", "arrival_airport"}
AMPLE = 16  # legs are counted whether or not they connect, so a bound is sought among this many times the results wanted


def search_requests(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("kind") == "search").select(
        "request_id", "from_point", "to_point", "departure_date", "booking_class",
        F.coalesce("max_connections", F.lit(DEFAULT_MAX_CONNECTIONS)).alias("max_conn"),
        F.coalesce("result_limit", F.lit(DEFAULT_LIMIT)).alias("lim"))


def resolve_points(req: DataFrame, airports: DataFrame, point: str, out: str) -> DataFrame:
    """(request_id, airport) for every airport a request's point names: code, or exact city text."""
    a = airports.select(F.col("airport_code").alias(out), F.col("city.en").alias("_en"), F.col("city.ru").alias("_ru"))
    p = req.select("request_id", F.col(point).alias("_p"))
    by_code = p.join(a, F.upper(F.col("_p")) == F.col(out)).select("request_id", out)
    by_en = p.join(a, F.col("_p") == F.col("_en")).select("request_id", out)
    by_ru = p.join(a, F.col("_p") == F.col("_ru")).select("request_id", out)
    return by_code.union(by_en).union(by_ru).distinct()


def legs_for_search(offers: DataFrame, flights: DataFrame) -> DataFrame:
    arr = flights.select("flight_id", "scheduled_arrival")
    return offers.join(arr, "flight_id").select(
        "flight_id", F.col("fare_conditions").alias("booking_class"), "departure_airport", "arrival_airport",
        "scheduled_departure", "scheduled_arrival", "recommended_price")


def _searches(req: DataFrame, airports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct searches with the widest limits asked for, and (request_id, search, max_conn, lim) of every request."""
    for point, out in (("from_point", "origins"), ("to_point", "dests")):
        named = resolve_points(req, airports, point, "_airport")
        req = req.join(named.groupBy("request_id").agg(F.array_sort(F.collect_set("_airport")).alias(out)), "request_id")
    asked = cut(req.withColumn("max_conn", F.greatest("max_conn", F.lit(0))))
    key = ["origins", "dests", "departure_date", "booking_class"]
    searches = asked.groupBy(*key).agg(F.min("request_id").alias("search"), F.max("max_conn").alias("max_conn"),
                                       F.max("lim").alias("lim"))
    goal = Window.partitionBy("dests", "booking_class")
    searches = cut(searches.withColumn("goal", F.min("search").over(goal)))
    return searches, asked.join(searches.select(*key, "search"), key).select("request_id", "search", "max_conn", "lim")


def _airport_pairs(legs: DataFrame) -> DataFrame:
    """Airports joined by a leg, per class: ``last`` departure, lowest ``fare`` and number of ``flights``."""
    return legs.groupBy("booking_class", F.col("departure_airport").alias("at"), F.col("arrival_airport").alias("to")).agg(
        F.max("scheduled_departure").alias("last"), F.min("recommended_price").alias("fare"),
        F.count(F.lit(1)).cast("double").alias("flights"))


def _onward(searches: DataFrame, pairs: DataFrame, most: int) -> tuple[DataFrame, int]:
    """(goal, at, left, until): who leaves ``at`` after ``until`` cannot reach the goal in ``left`` more legs.

    Waiting times are left out, so ``until`` may be late but never early.  Also
    returns the number of legs from which more make no difference.
    """
    pairs = pairs.select("booking_class", "at", "to", "last")
    goals = searches.select("goal", "booking_class", "dests").distinct()
    last = (goals.select("goal", "booking_class", F.explode("dests").alias("to")).join(pairs, ["booking_class", "to"])
                 .groupBy("goal", "booking_class", "at").agg(F.max("last").alias("until")))
    found, before, left = None, None, 0
    while left < most:
        left += 1
        seen = Observation()
        last = cut(last.observe(seen, F.count(F.lit(1)).alias("n"), F.sum(F.unix_micros("until").cast("decimal(38,0)"))
                                .alias("sum")))
        if (seen.get["n"], seen.get["sum"]) == before:
            return found, left - 1
        before = seen.get["n"], seen.get["sum"]
        step = last.select("goal", "at", F.lit(left).alias("left"), "until")
        found = step if found is None else found.unionByName(step)
        further = (last.withColumnRenamed("at", "to").join(pairs, ["booking_class", "to"])
                       .select("goal", "booking_class", "at", F.least("until", "last").alias("until")))
        last = last.unionByName(further).groupBy("goal", "booking_class", "at").agg(F.max("until").alias("until"))
    return found, left


def _first_legs(searches: DataFrame, legs: DataFrame, tz: str) -> DataFrame:
    """Paths of one leg: every leg from an origin within the day asked for."""
    start = day_start(F.col("departure_date"), tz)
    day = F.floor(F.unix_seconds(start) / DAY_SECONDS)
    asked = (searches.withColumn("start", start).withColumn("day", F.explode(F.array(day, day + 1)))
                     .withColumn("departure_airport", F.explode("origins")))
    legs = legs.withColumn("day", F.floor(F.unix_seconds("scheduled_departure") / DAY_SECONDS))
    return (asked.join(legs, ["booking_class", "departure_airport", "day"])
                 .where((F.col("scheduled_departure") >= F.col("start"))
                        & (F.col("scheduled_departure") < F.col("start") + F.expr("INTERVAL 1 DAY")))
                 .select("search", "goal", "booking_class", "dests", "max_conn", "lim",
                         F.array("flight_id").alias("flight_ids"),
                         F.array("departure_airport", "arrival_airport").alias("airports"),
                         F.col("arrival_airport").alias("at"), F.col("scheduled_arrival").alias("arrived"),
                         F.col("scheduled_departure").alias("departure"),
                         F.col("recommended_price").cast(DecimalType(18, 2)).alias("total_price")))


def _extended(paths: DataFrame, legs: DataFrame, on: Sequence[str] = ("booking_class", "at")) -> DataFrame:
    """Every path with every leg that may follow it and agrees with it in ``on``."""
    return (paths.join(legs.withColumnRenamed("departure_airport", "at"), list(on))
                 .where(F.col("scheduled_departure") > F.col("arrived") + F.make_interval(hours=F.lit(LAYOVER_HOURS)))
                 .where(~F.array_contains("airports", F.col("arrival_airport")))
                 .select(*(c for c in paths.columns if c not in CHANGED_BY_LEG),
                         F.array_append("flight_ids", F.col("flight_id")).alias("flight_ids"),
                         F.array_append("airports", F.col("arrival_airport")).alias("airports"),
                         F.col("arrival_airport").alias("at"), F.col("scheduled_arrival").alias("arrived"),
                         (F.col("total_price") + F.col("recommended_price")).cast(DecimalType(18, 2)).alias("total_price")))


def _cheapest(paths: DataFrame, *of: Column | str) -> DataFrame:
    """The cheapest ``lim`` paths of each group."""
    rank = F.row_number().over(Window.partitionBy(*of).orderBy("total_price", "flight_ids"))
    return paths.withColumn("_rank", rank).where(F.col("_rank") <= F.col("lim")).drop("_rank")


def _ways(paths: DataFrame, *steps: DataFrame) -> DataFrame:
    """Every path with each choice of airports, ``ahead``, that the airport pairs of ``steps`` may still lead it through.

    No path that goes this way costs less than ``least``; ``flights`` tells how many
    there are if all legs connect.
    """
    ways = paths.withColumns({"stop": F.col("at"), "ahead": F.array().cast("array<string>"), "least": F.col("total_price"),
                              "flights": F.lit(1.0)})
    for step in steps:
        on = [c for c in ("goal", "booking_class") if c in step.columns]
        step = step.withColumnsRenamed({"at": "stop", "flights": "_flights"})
        ways = (ways.join(step, [*on, "stop"])
                    .where(F.col("arrived") + F.make_interval(hours=F.lit(LAYOVER_HOURS)) < F.col("last"))
                    .where(~F.array_contains("airports", F.col("to")) & ~F.array_contains("ahead", F.col("to")))
                    .select(*paths.columns, F.col("to").alias("stop"), F.array_append("ahead", F.col("to")).alias("ahead"),
                            (F.col("least") + F.col("fare")).cast(DecimalType(18, 2)).alias("least"),
                            (F.col("flights") * F.col("_flights")).alias("flights")))
    return ways


def _flown(ways: DataFrame, legs: DataFrame, left: int) -> DataFrame:
    """The cheapest ``lim`` paths of each search that take ``left`` more legs through the airports ``ahead``."""
    for place in range(1, left + 1):
        ways = _extended(ways.withColumn("arrival_airport", F.element_at("ahead", place)), legs,
                         ["booking_class", "at", "arrival_airport"])
    return _cheapest(ways, "search")


def _price_bound(ways: DataFrame, legs: DataFrame, left: int) -> DataFrame:
    """(search, bound): a price at which there are ``lim`` paths, for searches whose cheapest ways give so many."""
    cheaper = Window.partitionBy("search").orderBy("least", "flight_ids", "ahead").rowsBetween(Window.unboundedPreceding, -1)
    first = (ways.withColumn("_cheaper", F.coalesce(F.sum("flights").over(cheaper), F.lit(0.0)))
                 .where(F.col("_cheaper") < AMPLE * F.col("lim")).drop("_cheaper"))
    return (_flown(first, legs, left).groupBy("search")
            .agg(F.max("total_price").alias("bound"), F.count(F.lit(1)).alias("_n"), F.first("lim").alias("_lim"))
            .where(F.col("_n") >= F.col("_lim")).select("search", "bound"))


def itineraries(requests: DataFrame, offers: DataFrame, flights: DataFrame, airports: DataFrame,
                tz: str = "UTC") -> DataFrame:
    """request_id, flight_ids, origin, destination, departure, total_price, connections."""
    searches, members = _searches(search_requests(requests), airports)
    legs = cut(legs_for_search(offers, flights))
    most = searches.agg(F.max("max_conn")).first()[0] or 0
    pairs = cut(_airport_pairs(legs))
    onward, settled = _onward(searches, pairs, most)
    last_step = cut(searches.select("goal", "booking_class", F.explode("dests").alias("to")).distinct()
                            .join(pairs, ["booking_class", "to"]))

    def hopeful(paths: DataFrame, connections: int) -> DataFrame:
        """Paths that may go on and can still reach a destination."""
        left = F.least(F.col("max_conn") - connections, F.lit(settled))
        return (paths.withColumn("left", left).join(onward, ["goal", "at", "left"])
                     .where(F.col("arrived") + F.make_interval(hours=F.lit(LAYOVER_HOURS)) < F.col("until"))
                     .where(F.size(F.array_except("dests", "airports")) > 0)
                     .drop("left", "until"))

    def ended(paths: DataFrame, connections: int) -> DataFrame:
        return paths.select("search", "flight_ids", F.get("airports", F.lit(0)).alias("origin"),
                            F.col("at").alias("destination"), "departure", "total_price",
                            F.lit(connections).alias("connections"))

    paths = cut(_first_legs(searches, legs, tz))
    results = cut(ended(_cheapest(paths.where(F.array_contains("dests", F.col("at"))), "search"), 0))
    for connections in range(1, most + 1):
        found = results.groupBy("search").agg(F.count(F.lit(1)).alias("_n"))
        wanted = (searches.where(F.col("max_conn") >= connections).join(found, "search", "left")
                          .select("search", (F.col("lim") - F.coalesce("_n", F.lit(0))).alias("lim")).where(F.col("lim") > 0))
        if connections > 2:
            paths = _extended(paths.join(wanted.select("search"), "search", "left_semi"), legs)
            paths, going_on = cut_counted(_cheapest(hopeful(paths, connections - 2), "search", F.array_sort("airports"),
                                                    F.element_at("flight_ids", -1)))
            if going_on == 0:
                break
        steps = [last_step] if connections == 1 else [pairs, last_step]
        ways = _ways(paths.drop("lim").join(wanted, "search"), *steps)
        bound = cut(_price_bound(ways, legs, len(steps)))
        ways = ways.join(bound, "search", "left").where(F.col("bound").isNull() | (F.col("least") <= F.col("bound")))
        results = cut(results.unionByName(ended(_flown(ways, legs, len(steps)), connections)))
    own = Window.partitionBy("request_id").orderBy("connections", "total_price", "flight_ids")
    return (results.join(members, "search").where(F.col("connections") <= F.col("max_conn"))
                   .withColumn("_rank", F.row_number().over(own)).where(F.col("_rank") <= F.col("lim"))
                   .select("request_id", "flight_ids", "origin", "destination", "departure", "total_price",
                           F.col("connections").cast(IntegerType())))


def itinerary_search(spark: SparkSession, data_dir: str, tz: str = "UTC", as_of=pricing.AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    offers = travel.offers(pricing.PricingRun(spark, data_dir, as_of).prices, t.segments)
    return itineraries(t.service_requests, offers, t.flights, t.airports, tz)
