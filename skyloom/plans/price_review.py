"""Reviews of the fare job: what changed between price lists, how long rules held, how well they predicted
sales, and which legs were sold at other prices than the list said.

All jobs store what they compare, so a review can be read again later.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from skyloom.functions import as_instant, instant_lit
from skyloom.operators.frontier import work_folder
from skyloom.plans.pricing import (AS_OF, PricingRun, derive_rules, flight_sales_history, published_prices,
                                   upcoming_fares)
from skyloom.plans.travel import distinct_segments
from skyloom.sources.stored import store
from skyloom.sources.tables import Tables

PREVIOUS = datetime(2025, 11, 1, tzinfo=timezone.utc)
CUTOFF = datetime(2025, 10, 1, tzinfo=timezone.utc)
MONTHS = [datetime(2025, month, 1, tzinfo=timezone.utc) for month in range(7, 13)]
ENTRY = ["flight_id", "fare_conditions"]


def changed_entries(old: DataFrame, new: DataFrame, as_of=AS_OF) -> DataFrame:
    """Flight classes that only one price list has, or that both have at different prices.

    A flight class missing from the new list has 'departed' if its flight left
    before ``as_of``, and was 'dropped' otherwise.
    """
    def entries(prices: DataFrame, name: str) -> DataFrame:
        return prices.select(*ENTRY, F.col("scheduled_departure").alias(f"{name}_departure"),
                             F.col("recommended_price").alias(f"{name}_price"))

    departure = F.coalesce("new_departure", "old_departure")
    change = (F.when(F.col("old_price").isNull(), "added")
               .when(F.col("new_price").isNotNull(), "repriced")
               .when(departure < instant_lit(as_of), "departed")
               .otherwise("dropped"))
    return (entries(old, "old").join(entries(new, "new"), ENTRY, "full")
            .where(~F.col("old_price").eqNullSafe(F.col("new_price")))
            .select(*ENTRY, change.alias("change"), departure.alias("scheduled_departure"), "old_price", "new_price",
                    (F.col("new_price") - F.col("old_price")).cast(DecimalType(11, 2)).alias("difference")))


def forecast_errors(forecast: DataFrame, actual: DataFrame) -> DataFrame:
    """Forecast price, median price sold and their difference, per flight class that has both rows."""
    sold = actual.select(*ENTRY, "median_price")
    return forecast.select(*ENTRY, "rule_priority", "recommended_price").join(sold, ENTRY).withColumn(
        "error", F.col("recommended_price").cast("double") - F.col("median_price"))


def error_summary(errors: DataFrame) -> DataFrame:
    """Mean, mean absolute and largest absolute error per rule tier and class."""
    return errors.groupBy("rule_priority", "fare_conditions").agg(
        F.count(F.lit(1)).alias("compared"), F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mean_abs_error"), F.max(F.abs("error")).alias("worst_error"))


def date_name(date) -> str:
    """The text under which the tables of a date are stored."""
    return as_instant(date).isoformat()


def archive_rules(spark: SparkSession, data_dir: str, path: str, dates: Sequence = MONTHS) -> DataFrame:
    """Store the fare rules of several dates under ``path`` and return those of these dates.

    What a past flight sold doesn't depend on the date, so the segments are
    summarised once and every date takes the flights before it.  Storing a date
    again replaces its rules and leaves other dates alone.
    """
    history = PricingRun(spark, data_dir, max(map(as_instant, dates))).history_full
    for date in dates:
        rules = derive_rules(history.where(F.col("scheduled_departure") < instant_lit(date)), date)
        stored = store(rules.withColumn("as_of", F.lit(date_name(date))), path, ["as_of"])
    return stored.where(F.col("as_of").isin([date_name(d) for d in dates]))


def archive_price_lists(spark: SparkSession, data_dir: str, folder: str, dates: Sequence = MONTHS) -> DataFrame:
    """Store the rules and the price lists of several dates under ``folder``; return the lists of these dates."""
    t = Tables(spark, data_dir)
    rules = archive_rules(spark, data_dir, f"{folder}/pricing_rules", dates)
    for date in dates:
        fares = upcoming_fares(t.flights, t.routes, t.seats, rules.where(F.col("as_of") == date_name(date)), date)
        stored = store(published_prices(fares).withColumn("as_of", F.lit(date_name(date))),
                       f"{folder}/price_lists", ["as_of"])
    return stored.where(F.col("as_of").isin([date_name(d) for d in dates]))


def rule_periods(rules: DataFrame, dates: Sequence = MONTHS) -> DataFrame:
    """From when to when each rule held its price: one row per longest run of consecutive ``dates``.

    A rule is known by its tier, route, airplane and class, in the second tier by
    its airport pair and class.  ``valid_to`` is null while the rule still holds.
    """
    days = F.array(*[instant_lit(d) for d in sorted({as_instant(d) for d in dates})])
    airports = [F.when(F.col("priority") == 2, F.col(c)).alias(c) for c in ("departure_airport", "arrival_airport")]
    rule = ["priority", "route_no", "airplane_code", "departure_airport", "arrival_airport", "fare_conditions"]
    dated = rules.select("priority", "route_no", "airplane_code", *airports, "fare_conditions", "recommended_price",
                         F.array_position(days, F.col("created_at")).cast("int").alias("day"))
    by_day = Window.partitionBy(*rule).orderBy("day")
    goes_on = ((F.lag("day").over(by_day) == F.col("day") - 1)
               & F.lag("recommended_price").over(by_day).eqNullSafe(F.col("recommended_price")))
    runs = (dated.withColumn("first", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("day")))
                 .withColumn("first", F.max("first").over(by_day)))
    return (runs.groupBy(*rule, "first", "recommended_price").agg(F.max("day").alias("last"))
                .select(*rule, F.get(days, F.col("first") - 1).alias("valid_from"),
                        F.get(days, F.col("last")).alias("valid_to"), "recommended_price"))


def _list_in_force(booked: Column, dates: Sequence) -> Column:
    """Number of the latest of the ascending ``dates`` that is not after ``booked``, from 0; -1 before the first."""
    return F.size(F.filter(F.array(*[instant_lit(d) for d in dates]), lambda d: d <= booked)) - 1


def judged_legs(segments: DataFrame, tickets: DataFrame, bookings: DataFrame, price_lists: DataFrame,
                dates: Sequence = MONTHS) -> DataFrame:
    """Every leg booked since the first of ``dates`` beside the price of the list then in force.

    ``verdict`` is 'unlisted', 'unpriced' (sold without a price), 'off_list' or 'on_list'.
    """
    dates = sorted({as_instant(d) for d in dates})
    number = _list_in_force(F.col("book_date"), dates)
    booked = (bookings.select("book_ref", number.alias("n")).where(F.col("n") >= 0)
                      .select("book_ref", F.get(F.array(*[instant_lit(d) for d in dates]), F.col("n")).alias("published_at"),
                              F.get(F.array(*[F.lit(date_name(d)) for d in dates]), F.col("n")).alias("as_of")))
    legs = distinct_segments(segments).join(tickets.select("ticket_no", "book_ref").join(booked, "book_ref"), "ticket_no")
    listed = price_lists.select("as_of", *ENTRY, "recommended_price")
    verdict = (F.when(F.col("recommended_price").isNull(), "unlisted").when(F.col("price").isNull(), "unpriced")
                .when(F.col("price") != F.col("recommended_price"), "off_list").otherwise("on_list"))
    return legs.join(listed, ["as_of", *ENTRY], "left").select(
        "published_at", "book_ref", "ticket_no", *ENTRY, "price", "recommended_price", verdict.alias("verdict"))


def control_summary(judged: DataFrame) -> DataFrame:
    """Legs, verdicts and sums paid and listed, per price list and class."""
    compared = F.col("verdict").isin("off_list", "on_list")

    def having(verdict: str) -> Column:
        return F.count_if(F.col("verdict") == verdict).alias(verdict)

    def total(name: str, out: str) -> Column:
        return F.coalesce(F.sum(F.when(compared, F.col(name))), F.lit(0)).cast(DecimalType(18, 2)).alias(out)

    return judged.groupBy("published_at", "fare_conditions").agg(
        F.count(F.lit(1)).alias("legs"), having("unlisted"), having("unpriced"), having("off_list"),
        total("price", "paid"), total("recommended_price", "listed"))


def price_list_changes(spark: SparkSession, data_dir: str, previous=PREVIOUS, as_of=AS_OF) -> DataFrame:
    """Store the price lists of two dates and compare them as stored."""
    work = work_folder(spark, "price-lists")
    stored = []
    for name, date in (("old", previous), ("new", as_of)):
        path = f"{work}/{name}-{date:%Y%m%dT%H%M%S}"
        PricingRun(spark, data_dir, date).prices.write.parquet(path)
        stored.append(spark.read.parquet(path))
    return changed_entries(*stored, as_of)


def fare_backtest(spark: SparkSession, data_dir: str, cutoff=CUTOFF, as_of=AS_OF) -> DataFrame:
    """Price the flights after ``cutoff`` from sales before it, and compare with what was then sold."""
    forecast = PricingRun(spark, data_dir, cutoff).upcoming
    actual = flight_sales_history(spark, data_dir, as_of).where(F.col("scheduled_departure") >= instant_lit(cutoff))
    path = f"{work_folder(spark, 'fare-backtest')}/errors"
    forecast_errors(forecast, actual).write.parquet(path)
    return error_summary(spark.read.parquet(path))


def fare_rule_history(spark: SparkSession, data_dir: str, dates: Sequence = MONTHS) -> DataFrame:
    """Store the fare rules of every date, then read from when to when each price held."""
    path = f"{work_folder(spark, 'fare-rules')}/pricing_rules"
    return rule_periods(archive_rules(spark, data_dir, path, dates), dates)


def off_list_sales(spark: SparkSession, data_dir: str, dates: Sequence = MONTHS) -> DataFrame:
    """Store the price list of every date and all legs beside their listed price, then sum up the stored legs.

    The legs are stored by verdict, so those sold off the list can be read on their own.
    """
    work = work_folder(spark, "price-control")
    t = Tables(spark, data_dir)
    judged = judged_legs(t.segments, t.tickets, t.bookings, archive_price_lists(spark, data_dir, work, dates), dates)
    return control_summary(store(judged, f"{work}/legs", ["verdict"]))
