"""Family tree: all known ancestors of every complete person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.operators.frontier import closure, cut
from skyloom.plans.normalize import PARENT_TYPES, complete_people
from skyloom.plans.people import Consolidation
from skyloom.sources.tables import Tables

CHILD_TYPES = ("son", "daughter", "child")


def stated_parents(relations: DataFrame, person: DataFrame) -> DataFrame:
    """Distinct (person_id, ancestor_id) of complete people and their parents, whichever side states the link."""
    up = relations.where(F.col("label").isin(*PARENT_TYPES)).select("person_id", F.col("target_id").alias("ancestor_id"))
    down = relations.where(F.col("label").isin(*CHILD_TYPES)).select(
        F.col("target_id").alias("person_id"), F.col("person_id").alias("ancestor_id"))
    links = up.unionByName(down).where(F.col("person_id") != F.col("ancestor_id"))
    for end in ("person_id", "ancestor_id"):
        links = links.join(person.select(F.col("id").alias(end)), end, "left_semi")
    return links.select("person_id", "ancestor_id").distinct()


def ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known ancestor of each person and the fewest generations between them.

    People whom wrong links make their own ancestors have a row for themselves,
    with the length of their shortest cycle.
    """
    job = Consolidation(Tables(spark, data_dir).person_fragments)
    person = cut(complete_people(job.document_rows()).select("id"))
    return closure(stated_parents(job.relations(), person), "person_id", "ancestor_id", "generations")
