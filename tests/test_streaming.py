"""Streams equal their batch jobs across micro-batch splits and a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from skyloom.plans import text
from skyloom.plans.travel import sold_counts
from skyloom.streaming import chunks, stock


def _split_feed(spark, sf_dir, folder, parts=6):
    moves = spark.read.parquet(f"{sf_dir}/stock_movements.parquet")
    quantiles = ",".join(str(i / parts) for i in range(1, parts))
    bounds = list(moves.selectExpr(f"percentile_approx(move_id, array({quantiles}))").collect()[0][0])
    edges = [None, *bounds, None]
    for i in range(parts):
        part = moves
        if edges[i] is not None:
            part = part.where(F.col("move_id") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("move_id") <= edges[i + 1])
        part.write.mode("overwrite").parquet(f"{folder}/part{i}")


def test_stock_stream_replaces_a_repeated_epoch(spark, scratch):
    import os
    moves = [(1, "a", "w", 8, None), (2, "a", "w", 5, None), (2, "a", "w", 5, None), (3, "b", "w", None, None)]
    later = [(2, "a", "w", 5, None), (4, "a", "w", -9, None), (5, "a", "w", 7, None), (6, "b", "w", 10, None)]
    for i, rows in enumerate([moves, later]):
        spark.createDataFrame(rows, stock.MOVE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/part{i}")
        stock.start_alerts(spark, f"{scratch}/feed/*", f"{scratch}/alerts", f"{scratch}/ckpt").awaitTermination()
    want = [(2, "a", "w", 5, 13), (5, "a", "w", 7, 11), (6, "b", "w", 10, 10)]
    assert sorted(map(tuple, stock.written_alerts(spark, f"{scratch}/alerts").collect())) == want
    # as if the query had stopped after writing the second epoch, before noting that it was done
    os.rename(f"{scratch}/ckpt/commits/1", f"{scratch}/commit-lost")
    os.rename(f"{scratch}/ckpt/commits/.1.crc", f"{scratch}/commit-lost.crc")
    stock.start_alerts(spark, f"{scratch}/feed/*", f"{scratch}/alerts", f"{scratch}/ckpt").awaitTermination()
    assert sorted(map(tuple, stock.written_alerts(spark, f"{scratch}/alerts").collect())) == want


def test_chunk_stream_equals_batch_across_restart(spark, sf01, scratch):
    from tests.text_lines import write_lines_for_test
    write_lines_for_test(spark, sf01, f"{scratch}/all")
    import glob
    import os
    import shutil
    files = sorted(glob.glob(f"{scratch}/all/*.txt"))
    os.makedirs(f"{scratch}/src")
    for f in files[: len(files) // 2]:
        shutil.copy(f, f"{scratch}/src/")
    chunks.start_chunks(spark, f"{scratch}/src", f"{scratch}/pieces", f"{scratch}/ckpt",
                        max_files_per_trigger=1).awaitTermination()
    for f in files[len(files) // 2:]:
        shutil.copy(f, f"{scratch}/src/")
    chunks.start_chunks(spark, f"{scratch}/src", f"{scratch}/pieces", f"{scratch}/ckpt",
                        max_files_per_trigger=3).awaitTermination()
    got = [tuple(r) for r in chunks.snapshot(spark, f"{scratch}/pieces").orderBy("rank").collect()]
    want = [tuple(r) for r in text.sorted_chunks(spark, sf01).orderBy("rank").collect()]
    assert got == want


def _split_requests(spark, sf_dir, folder, parts=4):
    req = spark.read.parquet(f"{sf_dir}/service_requests.parquet")
    ids = sorted(r.request_id for r in req.select("request_id").collect())
    cuts = [ids[len(ids) * i // parts] for i in range(parts)] + [ids[-1] + 1]
    for i in range(parts):
        req.where((F.col("request_id") >= cuts[i]) & (F.col("request_id") < cuts[i + 1])) \
           .write.mode("overwrite").parquet(f"{folder}/part{i}")


def _stream_twice(spark, start, sf01, scratch):
    import shutil
    _split_requests(spark, sf01, f"{scratch}/staged")
    for i in range(2):
        shutil.copytree(f"{scratch}/staged/part{i}", f"{scratch}/src/part{i}")
    start(spark, f"{scratch}/src/*", sf01, f"{scratch}/out", f"{scratch}/ckpt", max_files=1).awaitTermination()
    for i in range(2, 4):
        shutil.copytree(f"{scratch}/staged/part{i}", f"{scratch}/src/part{i}")
    start(spark, f"{scratch}/src/*", sf01, f"{scratch}/out", f"{scratch}/ckpt", max_files=1).awaitTermination()
    return spark.read.parquet(f"{scratch}/out/results").drop("epoch")


def test_check_in_stream_equals_batch(spark, sf01, scratch):
    from skyloom.plans import checkin
    from skyloom.streaming import service
    got = sorted(tuple(r) for r in _stream_twice(spark, service.start_check_in, sf01, scratch).collect())
    want = sorted(tuple(r) for r in checkin.check_in_batch(spark, sf01).collect())
    assert got == want
    issued = service.issued_by_stream(spark, f"{scratch}/out").collect()
    assert sorted((r.seat_no, r.boarding_no) for r in issued) == sorted(r[3:] for r in got if r[1] == "accepted")


def test_booking_stream_equals_batch(spark, sf01, scratch):
    from skyloom.plans import booking
    from skyloom.streaming import service
    got = {r.request_id: r for r in _stream_twice(spark, service.start_booking, sf01, scratch).collect()}
    want = {r.request_id: r for r in booking.booking_batch(spark, sf01).collect()}
    assert sorted(got) == sorted(want)
    for k, w in want.items():
        g = got[k]
        assert (g.status, g.reason, g.ticket_no, g.total_amount) == (w.status, w.reason, w.ticket_no, w.total_amount)
    sold = spark.read.schema(service.SOLD_SCHEMA).parquet(f"{scratch}/out/_sold")
    latest = {(r.flight_id, r.fare_conditions): r.n for r in sold.groupBy("flight_id", "fare_conditions")
              .agg(F.max_by("sold", "epoch").alias("n")).collect()}
    new = spark.read.parquet(f"{scratch}/out/segments").drop("epoch")
    old = spark.read.parquet(f"{sf01}/segments.parquet")
    assert latest == {(r.flight_id, r.fare_conditions): r.sold for r in sold_counts(old.unionByName(new)).collect()}
    refs = [g.book_ref for g in got.values() if g.status == "accepted"]
    assert len(set(refs)) == len(refs)
