"""Stored link crawl: decode page responses, walk the links, collect messages.

A page's response is its fetch with the largest ``fetch_id``.  Bodies are JSON
``{"message": string, "successors": [paths without leading slash]}``, parsed
with an explicit schema; a body that is null, cut off or not an object is
quarantined (``parsed = false``) and its page leads nowhere.  Reachability is
a breadth-first frontier loop (``operators.frontier``) that ends when no new
page is reached, so cycles and self-links are harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from skyloom.operators.frontier import bfs_levels, cut
from skyloom.sources.tables import Tables

BODY_SCHEMA = StructType([
    StructField("message", StringType()),
    StructField("successors", ArrayType(StringType())),
])


def latest_responses(responses: DataFrame) -> DataFrame:
    """One row per path: the fetch with the largest fetch_id (a partial aggregation per path)."""
    latest = (responses.groupBy("path")
                       .agg(F.max_by(F.struct("fetch_id", "status", "body"), F.col("fetch_id")).alias("r")))
    return latest.select("path", "r.fetch_id", "r.status", "r.body")


def decode(latest: DataFrame) -> DataFrame:
    """Add ``parsed``, ``message`` and ``links`` ('/'-prefixed, null and empty entries removed)."""
    j = F.from_json(F.col("body"), BODY_SCHEMA)
    out = latest.withColumn("_j", j)
    # only a text that is valid as a whole is one value both within brackets and within braces
    element = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    member = F.size(F.json_object_keys(F.concat(F.lit('{"body":'), F.col("body"), F.lit("}")))) == 1
    parsed = F.coalesce(element & member, F.lit(False))
    links = F.transform(F.filter(F.col("_j.successors"), lambda s: s.isNotNull() & (s != F.lit(""))),
                        lambda s: F.concat(F.lit("/"), s))
    return out.select("path", "fetch_id", "status", "body", parsed.alias("parsed"),
                      F.when(parsed, F.col("_j.message")).alias("message"),
                      F.when(parsed, F.coalesce(links, F.array().cast(ArrayType(StringType()))))
                       .otherwise(F.array().cast(ArrayType(StringType()))).alias("links"))


def link_pages(responses: DataFrame) -> DataFrame:
    """Pages whose latest response has status 200: path, parsed, message, links."""
    return (decode(latest_responses(responses)).where(F.col("status") == 200)
            .select("path", "parsed", "message", "links"))


def quarantined(responses: DataFrame) -> DataFrame:
    """Latest 200 responses whose body could not be parsed, with the reason."""
    return (decode(latest_responses(responses))
            .where((F.col("status") == 200) & ~F.col("parsed"))
            .select("path", "fetch_id",
                    F.when(F.col("body").isNull(), F.lit("null body")).otherwise(F.lit("malformed json"))
                     .alias("reason")))


def decoded_pages(responses: DataFrame) -> DataFrame:
    """Every page once, checkpointed without its body: path, status, readable, message, links."""
    readable = (F.col("status") == 200) & F.col("parsed")
    return cut(decode(latest_responses(responses)).select("path", "status", readable.alias("readable"), "message", "links"))


def _links(pages: DataFrame) -> DataFrame:
    return pages.where("readable").select(F.col("path").alias("src"), F.explode("links").alias("dst"))


def _reached(pages: DataFrame, roots: Sequence[str]) -> DataFrame:
    root_df = pages.sparkSession.createDataFrame([(r,) for r in roots], "path string")
    return bfs_levels(_links(pages), root_df, node="path")


def reachable(responses: DataFrame, roots: Sequence[str] = ("/",)) -> DataFrame:
    """Every page reachable from ``roots``: path, status of its latest response (null if never
    fetched), depth = fewest links from any root."""
    pages = decoded_pages(responses)
    return (_reached(pages, roots).join(pages.select("path", "status"), "path", "left")
            .select("path", "status", F.col("depth").cast("int")))


def reachable_messages(responses: DataFrame, roots: Sequence[str] = ("/",)) -> DataFrame:
    """Sorted distinct non-null messages of reachable pages with a parsed 200 response."""
    pages = decoded_pages(responses)
    return (pages.where(F.col("readable") & F.col("message").isNotNull())
                 .join(_reached(pages, roots).select("path"), "path", "left_semi")
                 .select("message").distinct().orderBy("message"))


def broken_targets(responses: DataFrame) -> DataFrame:
    """Paths that readable pages link to but that are not readable themselves.

    ``status`` is that of the latest response, null if the path was never fetched;
    ``pages`` is the number of readable pages that link to it.  Links are counted
    before they meet the pages, so a target with very many links is one row there.
    """
    pages = decoded_pages(responses)
    linked = _links(pages).distinct().groupBy("dst").agg(F.count(F.lit(1)).alias("pages"))
    return (linked.withColumnRenamed("dst", "path").join(pages.select("path", "status", "readable"), "path", "left")
                  .where(~F.coalesce("readable", F.lit(False))).select("path", "status", "pages"))


def crawl_link_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_pages(Tables(spark, data_dir).crawl_responses)


def reachable_pages(spark: SparkSession, data_dir: str, roots: Sequence[str] = ("/",)) -> DataFrame:
    return reachable(Tables(spark, data_dir).crawl_responses, roots)


def crawl_reachability(spark: SparkSession, data_dir: str, roots: Sequence[str] = ("/",)) -> DataFrame:
    return reachable_messages(Tables(spark, data_dir).crawl_responses, roots)


def crawl_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantined(Tables(spark, data_dir).crawl_responses)


def dead_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link targets that were never fetched or cannot be read."""
    return broken_targets(Tables(spark, data_dir).crawl_responses)
