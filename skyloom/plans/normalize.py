"""People normalization: staged people and relations become constrained
person and kinship edge tables, with a quality report and constraint checks.

Staging (``raw_person``, ``raw_relation``) is loaded from the consolidated
people document.  Then:

* ``person``     - complete people: both names non-empty, gender exactly male or female (boolean);
* ``parent_of``  - parent, father, mother links between two different persons, distinct;
* ``spouse_of``  - spouse, husband, wife links as ordered pairs, at most one spouse per person
  in each column (as if inserted one by one in pair order under two unique keys);
* ``sibling_of`` - sibling, brother, sister links as ordered pairs, not closed transitively.

Child, son and daughter links are staged but give no edge.  Constraint
violations and quality totals are reported as rows, never by failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from skyloom.operators.components import connected_components
from skyloom.operators.frontier import cut, cut_counted, work_folder
from skyloom.plans.people import ID_PATTERN, Consolidation
from skyloom.sources.people_xml import read_people_records, staging_tables, write_people
from skyloom.sources.tables import Tables

PARENT_TYPES = ("parent", "father", "mother")
SPOUSE_TYPES = ("spouse", "husband", "wife")
SIBLING_TYPES = ("sibling", "brother", "sister")
NAME_LIMIT = 100


def complete_people(raw_person: DataFrame) -> DataFrame:
    return (raw_person.where((F.col("firstname") != "") & (F.col("surname") != "")
                             & F.col("gender").isin("male", "female"))
                      .select("id", "firstname", "surname", (F.col("gender") == "male").alias("gender")))


def _known(df: DataFrame, col: str, person: DataFrame) -> DataFrame:
    return df.join(person.select(F.col("id").alias(col)), col, "left_semi")


def parent_edges(raw_relation: DataFrame, person: DataFrame) -> DataFrame:
    e = (raw_relation.where(F.col("relation_type").isin(*PARENT_TYPES))
                     .select(F.col("ref_id").alias("parent_id"), F.col("person_id").alias("child_id"))
                     .where(F.col("parent_id") != F.col("child_id")))
    return _known(_known(e, "parent_id", person), "child_id", person).distinct()


def pair_edges(raw_relation: DataFrame, person: DataFrame, types) -> DataFrame:
    e = (raw_relation.where(F.col("relation_type").isin(*types))
                     .where(F.col("person_id") != F.col("ref_id"))
                     .select(F.least("person_id", "ref_id").alias("person1_id"),
                             F.greatest("person_id", "ref_id").alias("person2_id")))
    return _known(_known(e, "person1_id", person), "person2_id", person).distinct()


def unique_pairs(pairs: DataFrame, left: str = "person1_id", right: str = "person2_id") -> DataFrame:
    """Pairs kept when inserted one by one in (left, right) order, skipping a pair whose left value
    is already a kept left value or whose right value is already a kept right value.

    Each round keeps every pending pair that is the first of its left group and
    of its right group (both found by partial aggregation), then drops the
    pending pairs they block.  The first pending pair overall is always kept,
    so the rounds end; each round is checkpointed.
    """
    pending = cut(pairs.select(left, right).distinct())
    kept = None
    while True:
        first_right = pending.groupBy(left).agg(F.min(right).alias("_r"))
        first_left = pending.groupBy(right).agg(F.min(left).alias("_l"))
        accept = (pending.join(first_right, left).where(F.col(right) == F.col("_r"))
                         .join(first_left, right).where(F.col(left) == F.col("_l"))
                         .select(left, right))
        accept, n_accept = cut_counted(accept)
        if n_accept == 0:
            return kept if kept is not None else pending.limit(0)
        kept = accept if kept is None else cut(kept.unionByName(accept))
        pending = cut(pending.join(accept.select(left), left, "left_anti")
                             .join(accept.select(right), right, "left_anti"))


def same_attribute_pairs(pairs: DataFrame, person: DataFrame, column: str = "gender") -> DataFrame:
    """Pairs whose two persons share ``column``: for spouses and gender, the pairs of one gender."""
    a = person.select(F.col("id").alias("person1_id"), F.col(column).alias("_a"))
    b = person.select(F.col("id").alias("person2_id"), F.col(column).alias("_b"))
    return (pairs.join(a, "person1_id").join(b, "person2_id").where(F.col("_a") == F.col("_b"))
                 .select("person1_id", "person2_id", F.col("_a").alias(column)))


def raw_quality(raw_person: DataFrame) -> DataFrame:
    return raw_person.agg(
        F.count(F.lit(1)).cast(LongType()).alias("total_raw"),
        F.count_if((F.col("firstname") == "") | (F.col("surname") == "")).cast(LongType()).alias("missing_names"),
        F.count_if(~F.col("gender").isin("male", "female")).cast(LongType()).alias("invalid_gender"))


def _violation(df: DataFrame, table: str, rule: str, key_cols) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in key_cols]).alias("row_key"))


def _duplicates(df: DataFrame, table: str, key_cols) -> DataFrame:
    d = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return _violation(d, table, "duplicate_key", key_cols)


def constraint_violations(person: DataFrame, parent_of: DataFrame, spouse_of: DataFrame,
                          sibling_of: DataFrame) -> DataFrame:
    """Every violated table constraint as (table_name, rule, row_key)."""
    out = [
        _violation(person.where(F.col("id").isNull() | ~F.col("id").rlike(ID_PATTERN)), "person", "id_format", ["id"]),
        _violation(person.where(F.col("id").isNull() | F.col("firstname").isNull() | F.col("surname").isNull()
                                | F.col("gender").isNull()), "person", "not_null", ["id"]),
        _violation(person.where((F.length("firstname") > NAME_LIMIT) | (F.length("surname") > NAME_LIMIT)),
                   "person", "name_length", ["id"]),
        _duplicates(person, "person", ["id"]),
    ]
    ids = person.select(F.col("id").alias("_pid")).distinct()
    for table, df, cols in [("parent_of", parent_of, ["parent_id", "child_id"]),
                            ("spouse_of", spouse_of, ["person1_id", "person2_id"]),
                            ("sibling_of", sibling_of, ["person1_id", "person2_id"])]:
        out.append(_duplicates(df, table, cols))
        for c in cols:
            unknown = df.join(ids, df[c] == ids["_pid"], "left_anti")
            out.append(_violation(unknown, table, "unknown_person", cols))
        out.append(_violation(df.where(F.col(cols[0]) == F.col(cols[1])), table, "self_link", cols))
        if table != "parent_of":
            out.append(_violation(df.where(F.col(cols[0]) >= F.col(cols[1])), table, "order", cols))
    for c, rule in [("person1_id", "duplicate_person1"), ("person2_id", "duplicate_person2")]:
        dup = spouse_of.join(spouse_of.groupBy(c).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1), c)
        out.append(_violation(dup, "spouse_of", rule, ["person1_id", "person2_id"]))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result.distinct()


def delete_people(tables: dict[str, DataFrame], ids: DataFrame) -> dict[str, DataFrame]:
    """The four tables without the given people and without every edge touching them."""
    gone = ids.select(F.col("id").alias("_gone")).distinct()
    out = {"person": tables["person"].join(gone, F.col("id") == F.col("_gone"), "left_anti")}
    for table, cols in [("parent_of", ["parent_id", "child_id"]), ("spouse_of", ["person1_id", "person2_id"]),
                        ("sibling_of", ["person1_id", "person2_id"])]:
        df = tables[table]
        for c in cols:
            df = df.join(gone, F.col(c) == F.col("_gone"), "left_anti")
        out[table] = df
    return out


# ---------------------------------------------------------------- the whole job

class Normalization:
    """Staging and normalized tables built from staging DataFrames."""

    def __init__(self, raw_person: DataFrame, raw_relation: DataFrame, gender_check: bool = False):
        self.raw_person = raw_person
        self.raw_relation = raw_relation
        self.person = complete_people(raw_person)
        self.parent_of = parent_edges(raw_relation, self.person)
        self.spouse_candidates = pair_edges(raw_relation, self.person, SPOUSE_TYPES)
        self.sibling_of = pair_edges(raw_relation, self.person, SIBLING_TYPES)
        self._spouse_of = None
        self.gender_check = gender_check
        self.spouse_failure = None

    @property
    def spouse_of(self) -> DataFrame:
        if self._spouse_of is None:
            spouses = unique_pairs(self.spouse_candidates)
            if self.gender_check and not same_attribute_pairs(spouses, self.person).isEmpty():
                self.spouse_failure = "spouse pairs share a gender; spouse_of left empty"
                spouses = spouses.limit(0)
            self._spouse_of = spouses
        return self._spouse_of

    def tables(self) -> dict[str, DataFrame]:
        return {"person": self.person, "parent_of": self.parent_of, "spouse_of": self.spouse_of,
                "sibling_of": self.sibling_of}


def export_document(spark: SparkSession, data_dir: str, path: str, files: int | None = None) -> None:
    """Consolidate the fragments of ``data_dir`` and write the people document under ``path``."""
    write_people(Consolidation(Tables(spark, data_dir).person_fragments).document_rows(), path, files)


def load_staging(spark: SparkSession, document_path: str, warehouse: str) -> tuple[DataFrame, DataFrame]:
    """Replace ``raw_person`` and ``raw_relation`` under ``warehouse`` from a people document."""
    raw_person, raw_relation = staging_tables(read_people_records(spark, document_path))
    raw_person.write.mode("overwrite").parquet(f"{warehouse}/raw_person")
    raw_relation.write.mode("overwrite").parquet(f"{warehouse}/raw_relation")
    return spark.read.parquet(f"{warehouse}/raw_person"), spark.read.parquet(f"{warehouse}/raw_relation")


def normalize_people(spark: SparkSession, document_path: str, warehouse: str,
                     gender_check: bool = False) -> DataFrame:
    """The whole normalization job: staging replaced, four tables written, checks and report.

    Returns one row per table with its row count after the run.  Rerunning
    replaces all six tables and gives the same counts.
    """
    raw_person, raw_relation = load_staging(spark, document_path, warehouse)
    norm = Normalization(raw_person, raw_relation, gender_check)
    counts = {"raw_person": raw_person.count(), "raw_relation": raw_relation.count()}
    for name, df in norm.tables().items():
        df.write.mode("overwrite").parquet(f"{warehouse}/{name}")
        counts[name] = spark.read.parquet(f"{warehouse}/{name}").count()
    if norm.spouse_failure:
        print(norm.spouse_failure)
    stored = {n: spark.read.parquet(f"{warehouse}/{n}") for n in ("person", "parent_of", "spouse_of", "sibling_of")}
    violations = constraint_violations(**stored)
    print("constraint violations:", violations.count())
    print("quality:", raw_quality(raw_person).collect()[0].asDict())
    return spark.createDataFrame(list(counts.items()), "table_name string, rows long")


# ---------------------------------------------------------------- table-level entries

def _staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The staging tables, loaded into a fresh work folder from a people document written there."""
    work = work_folder(spark, "people")
    export_document(spark, data_dir, f"{work}/document")
    return load_staging(spark, f"{work}/document", f"{work}/warehouse")


def people_xml_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the people document into a fresh work folder and return its records as read back."""
    work = work_folder(spark, "people")
    export_document(spark, data_dir, f"{work}/document")
    return read_people_records(spark, f"{work}/document")


def xml_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir)[1]


def normalized_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_people(_staged(spark, data_dir)[0])


def parent_edge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Normalization(*_staged(spark, data_dir)).parent_of


def spouse_edge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Normalization(*_staged(spark, data_dir)).spouse_candidates


def sibling_edge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Normalization(*_staged(spark, data_dir)).sibling_of


def unique_spouse_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Normalization(*_staged(spark, data_dir)).spouse_of


def spouse_gender_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    n = Normalization(*_staged(spark, data_dir))
    return same_attribute_pairs(n.spouse_of, n.person)


def people_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraint_violations(**Normalization(*_staged(spark, data_dir)).tables())


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_quality(_staged(spark, data_dir)[0])


def people_normalization(spark: SparkSession, data_dir: str, gender_check: bool = False) -> DataFrame:
    work = work_folder(spark, "people")
    export_document(spark, data_dir, f"{work}/document")
    return normalize_people(spark, f"{work}/document", f"{work}/warehouse", gender_check)


def families(raw_relation: DataFrame, person: DataFrame) -> DataFrame:
    """Each complete person with the smallest id of its family and the family's size.

    A family is everyone joined by staged relations of any type, in either
    direction, over any number of steps between complete people.
    """
    links = _known(_known(raw_relation.select("person_id", "ref_id"), "person_id", person), "ref_id", person)
    found = connected_components(links, "person_id", "ref_id", "person_id", "_family")
    placed = cut(person.select(F.col("id").alias("person_id")).join(found, "person_id", "left")
                       .select("person_id", F.coalesce("_family", "person_id").alias("family_id")))
    sizes = placed.groupBy("family_id").agg(F.count(F.lit(1)).alias("members"))
    return placed.join(sizes, "family_id").select("person_id", "family_id", "members")


def family_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_person, raw_relation = _staged(spark, data_dir)
    return families(raw_relation, complete_people(raw_person))


DEFAULT_DELETE_IDS = ("P000001", "P000002", "P000003")


def delete_stored_people(spark: SparkSession, warehouse: str, ids: DataFrame) -> DataFrame:
    """Rewrite the four tables of ``warehouse`` without the people ``ids(id)`` and their edges; report row counts.

    What stays is checkpointed before a table is replaced, so a lost executor
    never needs the rows that are being overwritten.
    """
    before = {name: spark.read.parquet(f"{warehouse}/{name}") for name in ("person", "parent_of", "spouse_of",
                                                                          "sibling_of")}
    rows_before = {name: df.count() for name, df in before.items()}
    kept = {name: cut(df) for name, df in delete_people(before, ids).items()}
    report = []
    for name, df in kept.items():
        df.write.mode("overwrite").parquet(f"{warehouse}/{name}")
        rows_after = df.count()
        report.append((name, rows_before[name], rows_before[name] - rows_after, rows_after))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_removed long, rows_after long")


def cascade_delete(spark: SparkSession, data_dir: str, ids=DEFAULT_DELETE_IDS) -> DataFrame:
    """Normalize the people into a fresh work folder, then remove ``ids`` from its tables."""
    work = work_folder(spark, "people")
    export_document(spark, data_dir, f"{work}/document")
    normalize_people(spark, f"{work}/document", f"{work}/warehouse")
    return delete_stored_people(spark, f"{work}/warehouse",
                                spark.createDataFrame([(i,) for i in ids], "id string"))
