"""Text lines cut into fixed-width pieces and sorted.

Lines are ``documents.text`` split on '\\n' only (a '\\r' stays in the line).
Every non-empty line is cut from its start into pieces of ``width`` code
points; the pieces of all lines are sorted by code point and numbered by a
distributed position scan (``operators.scan``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.operators.scan import positions_by_text
from skyloom.sources.tables import Tables

DEFAULT_WIDTH = 80


def document_lines(documents: DataFrame) -> DataFrame:
    """One row per line of each document: doc_id, line_no (1-based), line."""
    return documents.select("doc_id", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("pos", "line")) \
        .select("doc_id", (F.col("pos") + 1).alias("line_no"), "line")


def chunk_expression(line: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Array of consecutive pieces of at most ``width`` code points (empty for an empty line)."""
    if width < 1:
        raise ValueError("width must be positive")
    return F.regexp_extract_all(line, F.lit(f"(?s).{{1,{width}}}"), 0)


def pieces(lines: DataFrame, width: int = DEFAULT_WIDTH, line_col: str = "line") -> DataFrame:
    """Every piece of every non-empty line, repeats kept."""
    return (lines.where(F.length(F.col(line_col)) > 0)
                 .select(F.explode(chunk_expression(F.col(line_col), width)).alias("piece")))


def sorted_pieces(piece_rows: DataFrame) -> DataFrame:
    """All pieces in ascending code-point order with their 1-based rank."""
    return positions_by_text(piece_rows, "piece", "rank").select("rank", "piece")


def sorted_chunks(spark: SparkSession, data_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    return sorted_pieces(pieces(document_lines(Tables(spark, data_dir).documents), width))
