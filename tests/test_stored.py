"""Stored result tables: replaced as a whole or part by part, and previewed in order."""

from __future__ import annotations

from skyloom.sources.stored import preview, store


def test_only_the_parts_of_a_run_are_replaced(spark, scratch):
    def rows(*values):
        return spark.createDataFrame(values, "day string, n int")

    path = f"{scratch}/by-day"
    store(rows(("2025-01-01", 1), ("2025-01-02", 2)), path, ["day"])
    for _ in range(2):
        stored = store(rows(("2025-01-02", 3), ("2025-01-03", 4)), path, ["day"])
    assert stored.schema == rows(("", 0)).schema
    assert sorted(map(tuple, stored.collect())) == [("2025-01-01", 1), ("2025-01-02", 3), ("2025-01-03", 4)]
    assert store(rows(("x", 5)), f"{scratch}/whole").count() == store(rows(("x", 6)), f"{scratch}/whole").count() == 1


def test_preview_follows_the_order_whatever_the_files(spark):
    df = spark.createDataFrame([(i % 3, f"{i:02d}") for i in range(30)] + [(None, "b"), (0, None)], "k int, t string")
    want = [(None, "b"), (0, None), (0, "00"), (0, "03")]
    for files in (1, 7):
        assert [tuple(r) for r in preview(df.repartition(files), ["k"], 4).collect()] == want
    assert preview(df, ["k"], 0).count() == 0 and preview(df, ["t"], 99).count() == 32
