"""Fare pricing: sales history -> three tiers of median-price rules -> a price
for every class of every future flight.

Exact repeats of a segment are dropped on the whole row, and sales are counted per
(flight, class, price) with a map-side reduction, so neither a hot flight nor a
hot price meets in one task.  Past flights are picked from those counts: segments
that met their flight first would put a hot flight in one task.  Medians
come from those counts with a spilling window sort (``operators.median``): a
charter flight holding a large share of all sales costs one sorted run of its
distinct prices, not one in-memory map of all rows.

Rule tiers, most specific first:

1. ``route_airplane_class`` - route, airplane model and class, at least 3 flights;
2. ``airport_pair_class``   - directed airport pair and class, at least 3 flights;
3. ``global_class``         - class alone, any number of flights.

A rule's price is the median of the *per-flight* medians, not the median ticket.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType

from skyloom.functions import as_instant, instant_lit, money, percent
from skyloom.operators.frontier import cut, work_folder
from skyloom.operators.median import approx_median_by, median_by
from skyloom.operators.spread import tasks_for
from skyloom.operators.validity import join_valid_version
from skyloom.sources.stored import preview, store
from skyloom.sources.tables import Tables

AS_OF = datetime(2025, 12, 1, tzinfo=timezone.utc)
MIN_FLIGHTS = 3

TIER_ROUTE = (1, "route_airplane_class")
TIER_PAIR = (2, "airport_pair_class")
TIER_CLASS = (3, "global_class")

RULE_KEYS = ["route_no", "departure_airport", "arrival_airport", "airplane_code", "fare_conditions"]


# ---------------------------------------------------------------- flights

def operated(flights: DataFrame) -> DataFrame:
    """Flights whose status is not exactly 'Cancelled'."""
    return flights.where(F.col("status") != F.lit("Cancelled"))


def past_flights(flights: DataFrame, as_of=AS_OF) -> DataFrame:
    return operated(flights).where(F.col("scheduled_departure") < instant_lit(as_of))


def future_flights(flights: DataFrame, as_of=AS_OF) -> DataFrame:
    return operated(flights).where(F.col("scheduled_departure") >= instant_lit(as_of))


def flights_with_route(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Each flight with the route version valid at its scheduled departure; unmatched flights drop."""
    versions = routes.select("route_no", "valid_from", "valid_to", "departure_airport",
                             "arrival_airport", "airplane_code")
    return join_valid_version(flights, versions, key="route_no", at="scheduled_departure").drop(
        "valid_from", "valid_to")


# ---------------------------------------------------------------- history

def _history(segments: DataFrame, flights: DataFrame, routes: DataFrame, as_of) -> DataFrame:
    """Sales history with an extra exact decimal ``median_exact`` column."""
    past = flights_with_route(past_flights(flights, as_of).select(
        "flight_id", "route_no", "scheduled_departure", "status"), routes)
    stats = median_by(
        segments, ["flight_id", "fare_conditions"], "price", out="median_exact",
        distinct_by=["ticket_no"], partial=[], tasks=tasks_for(segments.count(), segments),
        final=[F.min("price").alias("min_price"),
               F.max("price").alias("max_price"),
               F.sum(F.col("price") * F.col("_c")).alias("_sum")],
        count_out="tickets_sold")
    return (stats.join(past, "flight_id")
                 .select("flight_id", "route_no", "departure_airport", "arrival_airport", "airplane_code",
                         "fare_conditions", "scheduled_departure",
                         F.col("tickets_sold").cast(LongType()).alias("tickets_sold"),
                         F.col("min_price").cast(DecimalType(10, 2)).alias("min_price"),
                         money(F.col("_sum") / F.col("tickets_sold"), 14, 2).alias("avg_price"),
                         F.col("median_exact").cast("double").alias("median_price"),
                         F.col("max_price").cast(DecimalType(10, 2)).alias("max_price"),
                         "median_exact"))


def sales_history(segments: DataFrame, flights: DataFrame, routes: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per past flight and class: count, min, rounded mean, exact median and max of priced sales.

    Exact repeats of a segment row count once; unpriced segments are ignored;
    flights with no route version valid at departure are left out.
    """
    return _history(segments, flights, routes, as_of).drop("median_exact")


def class_capacity(seats: DataFrame) -> DataFrame:
    """Distinct seats per airplane model and class."""
    return (seats.groupBy("airplane_code", "fare_conditions")
                 .agg(F.count_distinct("seat_no").cast(LongType()).alias("capacity")))


# ---------------------------------------------------------------- rules

def _tier(history: DataFrame, keys: list[str], tier: tuple[int, str], min_flights: int,
          extra_final=()) -> DataFrame:
    stats = median_by(
        history, keys, "median_exact", out="_median",
        partial=[F.min("min_price").alias("_min"), F.max("max_price").alias("_max"),
                 F.sum("tickets_sold").alias("_tickets"), *[c for c, _ in extra_final]],
        final=[F.min("_min").alias("min_price"), F.max("_max").alias("max_price"),
               F.sum("_tickets").alias("sample_count"), *[f for _, f in extra_final]],
        # history has one row per (flight, class), and every tier key contains the
        # class, so the row count of a group is its number of distinct flights
        count_out="sample_flights")
    if min_flights > 1:
        stats = stats.where(F.col("sample_flights") >= min_flights)
    priority, rule_type = tier
    cols = {k: (F.col(k) if k in stats.columns else F.lit(None).cast(StringType())) for k in RULE_KEYS}
    return stats.select(
        F.lit(priority).cast(IntegerType()).alias("priority"),
        F.lit(rule_type).alias("rule_type"),
        *[cols[k].alias(k) for k in RULE_KEYS],
        money(F.col("_median").cast(DecimalType(18, 6)), 10, 2).alias("recommended_price"),
        F.col("min_price").cast(DecimalType(10, 2)).alias("min_price"),
        F.col("max_price").cast(DecimalType(10, 2)).alias("max_price"),
        F.col("sample_count").cast(LongType()).alias("sample_count"),
        F.col("sample_flights").cast(LongType()).alias("sample_flights"))


def _rule_id() -> F.Column:
    parts = [F.col("priority").cast("string")] + [F.coalesce(F.col(k), F.lit("\u0000")) for k in RULE_KEYS]
    return F.sha2(F.concat_ws("|", *parts), 256)


def derive_rules(history: DataFrame, as_of=AS_OF, min_flights: int = MIN_FLIGHTS) -> DataFrame:
    """The three rule tiers stacked, with a stable ``rule_id`` and ``created_at = as_of``.

    ``history`` must carry ``median_exact`` (see ``_history``).
    """
    t1 = _tier(history, ["route_no", "airplane_code", "fare_conditions"], TIER_ROUTE, min_flights,
               extra_final=[(F.min("departure_airport").alias("_dep"), F.min("_dep").alias("departure_airport")),
                            (F.min("arrival_airport").alias("_arr"), F.min("_arr").alias("arrival_airport"))])
    t2 = _tier(history, ["departure_airport", "arrival_airport", "fare_conditions"], TIER_PAIR, min_flights)
    t3 = _tier(history, ["fare_conditions"], TIER_CLASS, 1)
    rules = t1.unionByName(t2).unionByName(t3)
    return rules.select(_rule_id().alias("rule_id"), *rules.columns,
                        instant_lit(as_of).alias("created_at"))


def approx_rules(history: DataFrame, min_flights: int = MIN_FLIGHTS, accuracy: int = 10000) -> DataFrame:
    """Tiers 1 and 2 with an approximate median (rank error <= n / accuracy) and exact extremes."""
    def tier(keys, t):
        extra = []
        if "departure_airport" not in keys:
            extra = [F.min("departure_airport").alias("departure_airport"),
                     F.min("arrival_airport").alias("arrival_airport")]
        stats = approx_median_by(history, keys, "median_exact", out="approx_price", accuracy=accuracy,
                                 aggs=[F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
                                       F.sum("tickets_sold").alias("sample_count"),
                                       F.count(F.lit(1)).alias("sample_flights"), *extra])
        stats = stats.where(F.col("sample_flights") >= min_flights)
        cols = {k: (F.col(k) if k in stats.columns else F.lit(None).cast(StringType())) for k in RULE_KEYS}
        return stats.select(F.lit(t[0]).cast(IntegerType()).alias("priority"),
                            *[cols[k].alias(k) for k in ["route_no", "departure_airport", "arrival_airport",
                                                         "airplane_code", "fare_conditions"]],
                            F.col("approx_price").cast("double").alias("approx_price"),
                            F.col("min_price").cast(DecimalType(10, 2)).alias("min_price"),
                            F.col("max_price").cast(DecimalType(10, 2)).alias("max_price"),
                            F.col("sample_count").cast(LongType()).alias("sample_count"),
                            F.col("sample_flights").cast(LongType()).alias("sample_flights"))
    return tier(["route_no", "airplane_code", "fare_conditions"], TIER_ROUTE).unionByName(
        tier(["departure_airport", "arrival_airport", "fare_conditions"], TIER_PAIR))


# ---------------------------------------------------------------- applying rules

def _rule_struct(rules: DataFrame, priority: int, keys: list[str], name: str) -> DataFrame:
    return (rules.where(F.col("priority") == priority)
                 .select(*keys, F.struct(
                     F.col("recommended_price"), F.col("priority").alias("rule_priority"),
                     F.col("rule_type"), F.col("sample_flights")).alias(name)))


def _class_list(seats: DataFrame) -> F.Column:
    """Every seat class, as one array that a scalar subquery gathers."""
    return seats.select(F.array_sort(F.collect_set("fare_conditions"))).scalar()


def upcoming_fares(flights: DataFrame, routes: DataFrame, seats: DataFrame, rules: DataFrame,
                   as_of=AS_OF) -> DataFrame:
    """Every future flight x every class, with capacity and the most specific rule's price.

    The distinct classes are exploded into each flight row, so the grid needs
    no join; capacity is a small (airplane, class) table.  The three rule tiers
    are plain left equi-joins (no lateral top-1), so each tier joins on its own
    key and the planner may broadcast or shuffle each independently.
    """
    future = flights_with_route(future_flights(flights, as_of).select(
        "flight_id", "route_no", "status", "scheduled_departure"), routes)
    grid = future.withColumn("fare_conditions", F.explode(_class_list(seats)))
    capacity = class_capacity(seats).withColumnRenamed("capacity", "class_capacity")
    grid = grid.join(capacity, ["airplane_code", "fare_conditions"], "left")
    grid = (grid.join(_rule_struct(rules, 1, ["route_no", "airplane_code", "fare_conditions"], "_r1"),
                      ["route_no", "airplane_code", "fare_conditions"], "left")
                .join(_rule_struct(rules, 2, ["departure_airport", "arrival_airport", "fare_conditions"], "_r2"),
                      ["departure_airport", "arrival_airport", "fare_conditions"], "left")
                .join(_rule_struct(rules, 3, ["fare_conditions"], "_r3"), ["fare_conditions"], "left"))
    rule = F.coalesce("_r1", "_r2", "_r3")
    return grid.select(
        "flight_id", "route_no", "departure_airport", "arrival_airport", "airplane_code", "fare_conditions",
        F.col("class_capacity").cast(LongType()).alias("class_capacity"),
        "scheduled_departure", "status",
        rule["recommended_price"].alias("recommended_price"),
        rule["rule_priority"].alias("rule_priority"),
        rule["rule_type"].alias("rule_type"),
        rule["sample_flights"].alias("sample_flights"))


PRICE_LIST_COLUMNS = ["flight_id", "route_no", "departure_airport", "arrival_airport", "airplane_code",
                      "fare_conditions", "class_capacity", "scheduled_departure", "recommended_price",
                      "rule_priority", "rule_type"]


def published_prices(upcoming: DataFrame) -> DataFrame:
    """Priced rows of the upcoming grid with the 11 published columns (unordered)."""
    return upcoming.where(F.col("recommended_price").isNotNull()).select(*PRICE_LIST_COLUMNS)


def order_price_list(prices: DataFrame) -> DataFrame:
    """The published order: departure, flight, class."""
    return prices.orderBy("scheduled_departure", "flight_id", "fare_conditions")


# ---------------------------------------------------------------- reports

def rule_counts(rules: DataFrame) -> DataFrame:
    return (rules.groupBy("priority", "rule_type")
                 .agg(F.count(F.lit(1)).cast(LongType()).alias("rule_count")))


def class_coverage(upcoming: DataFrame) -> DataFrame:
    agg = upcoming.agg(F.count(F.lit(1)).alias("total_flight_classes"),
                       F.count("recommended_price").alias("with_price"))
    return agg.select(F.col("total_flight_classes").cast(LongType()),
                      F.col("with_price").cast(LongType()),
                      percent(F.col("with_price"), F.col("total_flight_classes")).alias("coverage_percent"))


def flight_coverage(upcoming: DataFrame) -> DataFrame:
    per_flight = (upcoming.groupBy("flight_id")
                          .agg(F.max(F.col("recommended_price").isNotNull().cast("int")).alias("_priced")))
    agg = per_flight.agg(F.count(F.lit(1)).alias("total_future_flights"),
                         F.coalesce(F.sum("_priced"), F.lit(0)).alias("flights_with_price"))
    return agg.select(F.col("total_future_flights").cast(LongType()),
                      F.col("flights_with_price").cast(LongType()),
                      percent(F.col("flights_with_price"), F.col("total_future_flights"))
                      .alias("flight_coverage_percent"))


def rule_usage_share(upcoming: DataFrame) -> DataFrame:
    per_tier = (upcoming.where(F.col("recommended_price").isNotNull())
                        .groupBy("rule_priority").agg(F.count(F.lit(1)).alias("usage_count")))
    # at most one row per tier reaches this window
    total = F.sum("usage_count").over(Window.partitionBy())
    return per_tier.select("rule_priority", F.col("usage_count").cast(LongType()),
                           percent(F.col("usage_count"), total).alias("usage_percent"))


def class_price_stats(prices: DataFrame) -> DataFrame:
    return (prices.groupBy("fare_conditions")
                  .agg(F.count(F.lit(1)).cast(LongType()).alias("total"),
                       F.min("recommended_price").alias("min_price"),
                       money(F.avg("recommended_price"), 14, 2).alias("avg_price"),
                       F.max("recommended_price").alias("max_price")))


# ---------------------------------------------------------------- whole job

class PricingRun:
    """The pricing plan over one data folder, with its intermediate DataFrames.

    History feeds all three tiers; it is materialised once as a reliable
    checkpoint (one row per past flight and class, far smaller than the
    segments it summarises), so the tiers do not each re-aggregate the
    segments.
    """

    def __init__(self, spark: SparkSession, data_dir: str, as_of=AS_OF):
        t = Tables(spark, data_dir)
        self.as_of = as_of
        self.history_full = cut(_history(t.segments, t.flights, t.routes, as_of))
        self.history = self.history_full.drop("median_exact")
        self.capacity = class_capacity(t.seats)
        self.rules = derive_rules(self.history_full, as_of)
        self.upcoming = upcoming_fares(t.flights, t.routes, t.seats, self.rules, as_of)
        self.prices = published_prices(self.upcoming)


def refresh_price_list(spark: SparkSession, data_dir: str, warehouse_dir: str, as_of=AS_OF) -> dict:
    """Run the fare job and materialise every stage under ``warehouse_dir``.

    Writes ``flight_sales_history``, ``class_capacity``, ``upcoming_prices`` and
    ``price_list`` (replaced on each run) and ``pricing_rules``, which keeps the
    rules of every ``as_of``; a repeated run replaces those of its own.  Returns the audit reports as collected rows; each report is
    an aggregate of at most a few rows.
    """
    run = PricingRun(spark, data_dir, as_of)
    base = warehouse_dir.rstrip("/")
    run.history.write.mode("overwrite").parquet(f"{base}/flight_sales_history")
    run.capacity.write.mode("overwrite").parquet(f"{base}/class_capacity")
    made_at = as_instant(as_of).isoformat()
    rules = store(run.rules.withColumn("as_of", F.lit(made_at)), f"{base}/pricing_rules", ["as_of"])
    rules = rules.where(F.col("as_of") == made_at).drop("as_of")
    t = Tables(spark, data_dir)
    upcoming_fares(t.flights, t.routes, t.seats, rules, as_of).write.mode("overwrite").parquet(f"{base}/upcoming_prices")
    upcoming = spark.read.parquet(f"{base}/upcoming_prices")
    prices = published_prices(upcoming)
    order_price_list(prices).write.mode("overwrite").parquet(f"{base}/price_list")
    prices = spark.read.parquet(f"{base}/price_list")
    reports = {
        "rule_counts": rule_counts(rules).orderBy("priority").collect(),
        "class_coverage": class_coverage(upcoming).collect(),
        "flight_coverage": flight_coverage(upcoming).collect(),
        "rule_usage_share": rule_usage_share(upcoming).orderBy("rule_priority").collect(),
        "class_price_stats": class_price_stats(prices).orderBy("fare_conditions").collect(),
    }
    for name, rows in reports.items():
        print(name)
        for r in rows:
            print("  ", r.asDict())
    return reports


# ---------------------------------------------------------------- table-level entries

def flight_sales_history(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales_history(t.segments, t.flights, t.routes, as_of)


def seat_class_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_capacity(Tables(spark, data_dir).seats)


def pricing_rules(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return PricingRun(spark, data_dir, as_of).rules


def upcoming_fare_grid(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return PricingRun(spark, data_dir, as_of).upcoming


def price_list_refresh(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Run the whole fare job in a fresh work folder and return the stored price list in its published order."""
    work = work_folder(spark, "fares")
    refresh_price_list(spark, data_dir, work, as_of)
    return order_price_list(spark.read.parquet(f"{work}/price_list"))


def price_list_preview(spark: SparkSession, data_dir: str, n: int = 20, as_of=AS_OF) -> DataFrame:
    """The first rows of the price list that a run of the whole fare job has stored."""
    work = work_folder(spark, "fares")
    refresh_price_list(spark, data_dir, work, as_of)
    return preview(spark.read.parquet(f"{work}/price_list"), ["scheduled_departure", "flight_id", "fare_conditions"], n)


def published_price_rows(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The published price list rows without the presentation order."""
    return PricingRun(spark, data_dir, as_of).prices


def rule_count_report(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return rule_counts(PricingRun(spark, data_dir, as_of).rules)


def class_coverage_report(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return class_coverage(PricingRun(spark, data_dir, as_of).upcoming)


def flight_coverage_report(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return flight_coverage(PricingRun(spark, data_dir, as_of).upcoming)


def rule_usage_report(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return rule_usage_share(PricingRun(spark, data_dir, as_of).upcoming)


def class_price_report(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return class_price_stats(PricingRun(spark, data_dir, as_of).prices)


def approx_fare_medians(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return approx_rules(_history(t.segments, t.flights, t.routes, as_of))
