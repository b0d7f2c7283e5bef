"""The clean people document: write it as XML, read it back in parallel.

Document shape (element order is the schema order)::

    <people>
      <person id="P000001">
        <firstname/><surname/><gender/>
        <relations>  parent father mother spouse husband wife
                     child* son* daughter* sibling* brother* sister*  (each <x ref="..."/>)
        </relations>
      </person>
    </people>

Writing uses Spark's XML writer, one document per output file (one per
partition); empty slots and empty ``relations`` are omitted.  Reading splits
the text on ``</person>`` record boundaries, so any number of tasks read one
large file, and each record is parsed with ``from_xml`` and an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

SINGLE_SLOTS = ["parent", "father", "mother", "spouse", "husband", "wife"]
MANY_SLOTS = ["child", "son", "daughter", "sibling", "brother", "sister"]
SLOTS = SINGLE_SLOTS + MANY_SLOTS

_REF = StructType([StructField("_ref", StringType())])
RELATIONS_SCHEMA = StructType([*[StructField(s, _REF) for s in SINGLE_SLOTS],
                               *[StructField(s, ArrayType(_REF)) for s in MANY_SLOTS]])
PERSON_SCHEMA = StructType([
    StructField("_id", StringType()),
    StructField("firstname", StringType()),
    StructField("surname", StringType()),
    StructField("gender", StringType()),
    StructField("relations", RELATIONS_SCHEMA),
])


def nest(rows: DataFrame, *kept: str) -> DataFrame:
    """Flat document rows (id, names, gender, 12 slot columns) -> nested person rows, with the columns ``kept``."""
    single = [F.when(F.col(s).isNotNull(), F.struct(F.col(s).alias("_ref"))).alias(s) for s in SINGLE_SLOTS]
    many = [F.when(F.size(F.col(s)) > 0, F.transform(F.col(s), lambda v: F.struct(v.alias("_ref")))).alias(s)
            for s in MANY_SLOTS]
    any_slot = None
    for s in SINGLE_SLOTS:
        c = F.col(s).isNotNull()
        any_slot = c if any_slot is None else any_slot | c
    for s in MANY_SLOTS:
        any_slot = any_slot | (F.coalesce(F.size(F.col(s)), F.lit(0)) > 0)
    return rows.select(*kept, F.col("id").alias("_id"), "firstname", "surname", "gender",
                       F.when(any_slot, F.struct(*single, *many)).alias("relations"))


def _document_writer(nested: DataFrame):
    return (nested.write.mode("overwrite").format("xml")
                  .option("rootTag", "people").option("rowTag", "person").option("indent", "  "))


def write_people(rows: DataFrame, path: str, files: int | None = None) -> None:
    """Write flat document rows as formatted people XML documents under ``path``."""
    nested = nest(rows)
    if files:
        nested = nested.repartition(files)
    _document_writer(nested).save(path)


def write_people_by(rows: DataFrame, document: str, path: str) -> None:
    """Write one XML document for each value of the column ``document``, into a folder of its own.

    A document is one file and so is written by one task, which passes its people
    on one by one.  Documents that ``rows`` has no people for stay as they are.
    """
    nested = nest(rows, document).repartition(document)
    _document_writer(nested).partitionBy(document).option("partitionOverwriteMode", "dynamic").save(path)


def read_people_records(spark: SparkSession, path: str) -> DataFrame:
    """One nested person row per ``<person>`` record, split on record boundaries in parallel."""
    chunks = spark.read.option("lineSep", "</person>").text(path)
    tail = F.substring_index(F.col("value"), "<person", -1)
    has_open = F.col("value").contains("<person")
    # records written as <person .../> carry no closing tag and stay inside a chunk
    closed = F.regexp_extract_all(F.col("value"), F.lit(r"<person\b[^>]*/>"), 0)
    last = F.when(has_open & ~F.concat(F.lit("<person"), tail).rlike(r"^<person\b[^>]*/>\s*\z"),
                  F.concat(F.lit("<person"), tail, F.lit("</person>")))
    records = chunks.select(F.explode(F.concat(closed, F.when(last.isNotNull(), F.array(last))
                                                        .otherwise(F.array().cast(ArrayType(StringType()))))
                                      ).alias("record"))
    return records.select(F.from_xml("record", PERSON_SCHEMA).alias("p")).select("p.*")


def staging_tables(people: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(raw_person, raw_relation) from nested person rows; absent text becomes ''."""
    raw_person = people.select(F.col("_id").alias("id"),
                               *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("firstname", "surname",
                                                                                     "gender")])
    entries = F.flatten(F.array(
        *[F.array(F.struct(F.lit(s).alias("relation_type"), F.col(f"relations.{s}._ref").alias("ref_id")))
          for s in SINGLE_SLOTS],
        *[F.transform(F.coalesce(F.col(f"relations.{s}"), F.array().cast(ArrayType(_REF))),
                      _slot_entry(s)) for s in MANY_SLOTS]))
    raw_relation = (people.select(F.col("_id").alias("person_id"), F.explode(entries).alias("e"))
                          .select("person_id", "e.relation_type", "e.ref_id")
                          .where(F.col("ref_id").isNotNull() & (F.col("ref_id") != "")))
    return raw_person, raw_relation


def _slot_entry(slot: str):
    return lambda r: F.struct(F.lit(slot).alias("relation_type"), r["_ref"].alias("ref_id"))
