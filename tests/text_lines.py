"""Writes document lines as text files for the stream tests."""

from __future__ import annotations

from skyloom.plans.text import document_lines


def write_lines_for_test(spark, sf_dir, path, files=6):
    lines = document_lines(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("line")
    lines.repartition(files).write.mode("overwrite").option("lineSep", "\n").text(path)
