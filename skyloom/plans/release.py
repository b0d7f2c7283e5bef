"""Release of people documents: every source file is consolidated on its own and published only if it is valid.

All files are merged in one run.  To keep them apart, each id, first name and
reference is marked with its file while people are merged, so that neither an
id nor a name of one file ever meets those of another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from skyloom.operators.frontier import cut, work_folder
from skyloom.plans.people import Consolidation, validate_document
from skyloom.sources.fragments import REF_KINDS
from skyloom.sources.people_xml import SLOTS, write_people_by
from skyloom.sources.stored import store
from skyloom.sources.tables import Tables

SOURCE = "source_file"
MARK = r"^[0-9A-F]*:"


def _marked(parsed: DataFrame) -> DataFrame:
    """Parsed fragments whose ids, first names and references begin with their file's name in hexadecimal."""
    mark = F.concat(F.hex(F.encode(SOURCE, "UTF-8")), F.lit(":"))
    refs = {f"{kind}_refs": F.transform(f"{kind}_refs", lambda ref: F.concat(mark, ref)) for kind in REF_KINDS}
    return parsed.withColumns({"id": F.concat(mark, "id"), "firstname": F.concat(mark, "firstname")} | refs)


def _plain(rows: DataFrame, name: str) -> Column:
    if isinstance(rows.schema[name].dataType, ArrayType):
        return F.transform(name, lambda v: F.regexp_replace(v, MARK, "")).alias(name)
    return F.regexp_replace(name, MARK, "").alias(name)


def documents_by_source(fragments: DataFrame) -> DataFrame:
    """Document rows of every source file, each consolidated from its own fragments alone."""
    rows = Consolidation(fragments, _marked).document_rows()
    source = F.decode(F.unhex(F.substring_index("id", ":", 1)), "UTF-8")
    return rows.select(source.alias(SOURCE), _plain(rows, "id"), _plain(rows, "firstname"), "surname", "gender",
                       *[_plain(rows, slot) for slot in SLOTS])


def release_documents(fragments: DataFrame, warehouse: str) -> DataFrame:
    """Check the document of every source file and publish the valid ones.

    Writes ``violations`` and, under ``documents``, one XML document per published
    file; a held file's earlier document stays as it was.  A file without any
    person is held as empty.  Returns one row per file with its number of people
    and violations and its status.
    """
    rows = cut(documents_by_source(fragments))
    sources = fragments.select(SOURCE).distinct()
    none = F.lit(None).cast(StringType())
    empty = sources.join(rows, SOURCE, "left_anti").select(
        SOURCE, none.alias("person_id"), F.lit("empty_document").alias("rule"), none.alias("detail"))
    violations = store(validate_document(rows, [SOURCE]).unionByName(empty), f"{warehouse}/violations")

    def per_source(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy(SOURCE).agg(F.count(F.lit(1)).alias(name))

    def number(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast(LongType()).alias(name)

    report = cut(sources.join(per_source(rows, "people"), SOURCE, "left")
                        .join(per_source(violations, "violations"), SOURCE, "left")
                        .select(SOURCE, number("people"), number("violations"))
                        .withColumn("status", F.when(F.col("violations") == 0, "published").otherwise("held")))
    published = report.where(F.col("status") == "published")
    write_people_by(rows.join(published.select(SOURCE), SOURCE, "left_semi"), SOURCE, f"{warehouse}/documents")
    return report


def people_document_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the people documents of all source files into a fresh work folder."""
    return release_documents(Tables(spark, data_dir).person_fragments, work_folder(spark, "release"))
