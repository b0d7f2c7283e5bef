"""Connected components, and dates that do not depend on the session's time zone."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from skyloom.functions import day_in_zone, day_start
from skyloom.operators.components import components_by_shared_keys, connected_components


def test_long_chain_and_star(spark):
    order = random.Random(1).sample(range(400), 400)
    edges = list(zip(order, order[1:])) + [(1000, 1001 + i) for i in range(300)] + [(5000, 5000)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()))
    assert found == {i: 0 for i in range(1, 400)} | {1001 + i: 1000 for i in range(300)}


def test_items_with_shared_keys(spark):
    items = spark.createDataFrame([(i,) for i in range(5)], "item long")
    links = spark.createDataFrame([(0, "a"), (1, "a"), (1, "b"), (3, "b"), (2, None), (4, None)], "item long, key string")
    assert dict(map(tuple, components_by_shared_keys(items, links).collect())) == {0: 0, 1: 0, 2: 2, 3: 0, 4: 4}


def test_dates_in_another_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(F.timestamp_seconds(F.lit(1764903600)).alias("t")).select(  # 2025-12-05 03:00 UTC
            day_in_zone(F.col("t"), "UTC").cast("string"), day_in_zone(F.col("t"), "America/New_York").cast("string"),
            F.unix_seconds(day_start(F.lit("2025-12-05").cast("date"), "UTC"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2025-12-05", "2025-12-04", 1764892800)
