"""The cheapest chain of bookable connections for every search request, whatever the dates.

Each class has its own network: airports joined by the lowest bookable fare.
Networks are searched together, from the airports that requests start at, and a
request then takes the best of its airport pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StringType

from skyloom.plans import pricing, travel
from skyloom.plans.routing import best_routes
from skyloom.plans.search import resolve_points
from skyloom.sources.tables import Tables


def _node(fare_class: str, airport: str) -> Column:
    """An airport in the network of one class."""
    return F.concat(fare_class, F.lit("/"), airport)


def lowest_fares(requests: DataFrame, offers: DataFrame, airports: DataFrame) -> DataFrame:
    """request_id, status, price and path (airport codes) per search request.

    Equal prices go to the path with fewest legs, then to the smallest code
    list.  A request whose points share an airport costs 0 with an empty path.
    """
    req = requests.where(F.col("kind") == "search").select("request_id", "from_point", "to_point", "booking_class")
    edges = offers.where(F.col("recommended_price") >= 0).select(
        _node("fare_conditions", "departure_airport").alias("src"),
        _node("fare_conditions", "arrival_airport").alias("dst"),
        (F.col("recommended_price") * 100).cast("long").alias("price"), F.lit(1).alias("tickets"))
    trips = (req.select("request_id", "booking_class")
                .join(resolve_points(req, airports, "from_point", "_from"), "request_id")
                .join(resolve_points(req, airports, "to_point", "_to"), "request_id")
                .withColumn("src", _node("booking_class", "_from")).withColumn("dst", _node("booking_class", "_to")))
    routes = best_routes(edges, trips.where(F.col("src").isNotNull()).select("src").distinct())
    codes = F.transform("path", lambda node: F.substring_index(node, "/", -1))
    staying = F.struct(F.lit(0).cast("long").alias("price"), F.lit(0).alias("hops"),
                       F.array().cast(ArrayType(StringType())).alias("path"))
    going = F.when(F.col("price").isNotNull(), F.struct("price", "hops", codes.alias("path")))
    best = (trips.join(routes, ["src", "dst"], "left").groupBy("request_id")
                 .agg(F.min(F.when(F.col("_from") == F.col("_to"), staying).otherwise(going)).alias("_best")))
    return req.select("request_id").join(best, "request_id", "left").select(
        "request_id", F.when(F.col("_best").isNull(), "unreachable").otherwise("ok").alias("status"),
        (F.col("_best.price").cast(DecimalType(18, 0)) / 100).cast(DecimalType(18, 2)).alias("price"),
        F.col("_best.path").alias("path"))


def lowest_fare_routes(spark: SparkSession, data_dir: str, as_of=pricing.AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    offers = travel.offers(pricing.PricingRun(spark, data_dir, as_of).prices, t.segments)
    return lowest_fares(t.service_requests, offers, t.airports)
