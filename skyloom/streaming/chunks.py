"""Text lines chunked as they arrive; a sorted snapshot on request.

The stream reads text files (lines split on '\\n' only), cuts every
non-empty line into pieces with the batch expression of ``plans.text`` and
appends the pieces to a Parquet sink.  The sink and the query checkpoint give
exactly-once output across stops and restarts; the snapshot reads the sink
and numbers the pieces with the batch job's distributed sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyloom.plans.text import DEFAULT_WIDTH, chunk_expression, sorted_pieces


def start_chunks(spark: SparkSession, source: str, sink: str, checkpoint: str, width: int = DEFAULT_WIDTH,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(source)
    pieces = (lines.where(F.length("value") > 0)
                   .select(F.explode(chunk_expression(F.col("value"), width)).alias("piece")))
    writer = pieces.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)


def snapshot(spark: SparkSession, sink: str) -> DataFrame:
    """All pieces written so far, sorted, with their rank."""
    return sorted_pieces(spark.read.schema("piece string").parquet(sink))
