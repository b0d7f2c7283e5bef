"""Stock alerts over the warehouse feed as a Structured Streaming query.

The state is the stock of every (factory, ware) and the last move_id applied to
it.  Each micro-batch drops what was applied before (a row delivered again, in
the same or a later batch), runs the batch job's bucketed scan on the rest with
that stock as its start, and appends the rows whose supply crosses a multiple of
the ware's step.  A ware that makes up much of the feed is scanned by many tasks.

Alerts are written under ``epoch=<id>`` of the sink and the state of that epoch
beside the query's checkpoint, both with overwrite.  An epoch reads only the
state that the one before it left, so a retried or restarted epoch replaces its
own output: no alert is lost or repeated.  Older states may be deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyloom.operators.frontier import work_folder
from skyloom.plans.inventory import DEFAULT_STEP, alerts, balances
from skyloom.sources.tables import stream_parquet, table_path

MOVE_SCHEMA = "move_id long, factory string, ware string, amount long, moved_at timestamp"
ALERT_SCHEMA = "move_id long, factory string, ware string, amount long, balance long"
STATE_SCHEMA = "factory string, ware string, balance long, last_move_id long"


def not_applied(movements: DataFrame, state: DataFrame) -> DataFrame:
    """The movements that come after the last one applied to their factory and ware."""
    last = state.select("factory", "ware", "last_move_id")
    return (movements.join(last, ["factory", "ware"], "left")
                     .where(F.col("last_move_id").isNull() | (F.col("move_id") > F.col("last_move_id")))
                     .drop("last_move_id"))


def moved_on(state: DataFrame, movements: DataFrame) -> DataFrame:
    """The state after ``movements``."""
    return (state.unionByName(balances(movements).drop("moves")).groupBy("factory", "ware")
                 .agg(F.sum("balance").alias("balance"), F.max("last_move_id").alias("last_move_id")))


def start_alerts(spark: SparkSession, source: str, sink: str, checkpoint: str, steps=None, available_now: bool = True,
                 max_files_per_trigger: int | None = None, default_step: int = DEFAULT_STEP) -> StreamingQuery:
    """Read Parquet movement files under ``source`` as a stream and append alerts to ``sink``.

    ``steps`` is a ware -> step mapping or a ``(ware, step)`` DataFrame, as in the batch job.
    """
    reader = spark.readStream.schema(MOVE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stock = f"{checkpoint}/stock"

    def serve(batch: DataFrame, epoch: int) -> None:
        state = (spark.read.schema(STATE_SCHEMA).parquet(f"{stock}/epoch={epoch - 1}") if epoch
                 else spark.createDataFrame([], STATE_SCHEMA))
        fresh = not_applied(batch, state)
        alerts(fresh, steps, default_step, state).write.mode("overwrite").parquet(f"{sink}/epoch={epoch}")
        moved_on(state, fresh).write.mode("overwrite").parquet(f"{stock}/epoch={epoch}")

    writer = stream_parquet(reader, source).writeStream.foreachBatch(serve).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def written_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """All alerts that a stream has written to ``sink`` so far."""
    return spark.read.schema(f"{ALERT_SCHEMA}, epoch int").parquet(sink).drop("epoch")


def stock_alerts_stream(spark: SparkSession, data_dir: str, steps=None) -> DataFrame:
    """Run the alert stream over the feed table to completion and return the alerts written."""
    work = work_folder(spark, "stock-stream")
    start_alerts(spark, table_path(data_dir, "stock_movements"), f"{work}/alerts", f"{work}/checkpoint",
                 steps).awaitTermination()
    return written_alerts(spark, f"{work}/alerts")
