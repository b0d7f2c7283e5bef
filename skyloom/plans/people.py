"""Record consolidation: dirty person fragments -> merged people -> resolved,
labelled family links -> a validated people document.

Fragments join groups in ``frag_id`` (arrival) order.  A fragment joins the
group that last claimed its id, together with the group that last claimed its
name key (firstname + ' ' + surname); the former comes first.  The grown group
then claims its own id and name key.  A person is a group that claimed an id.

The work is split so that Python only sees keys:

1. fragments that share an id or a name key form components
   (``operators.components``); each component is grouped on its own, from ids
   and names alone, which gives every person's fragments in joining order;
2. Spark joins the fragments' contents back and aggregates them: each field is
   the first stated value in joining order, references are the distinct ones;
3. a group may claim a name that no single fragment states.  Components that
   such a claim connects are linked and grouped again until none is left.

References resolve by id, else by the group that claimed the name last, and
are labelled by the target's gender.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from skyloom._shipping import ship_by_value
from skyloom.functions import name_key
from skyloom.operators.components import components_by_shared_keys
from skyloom.operators.frontier import cut, cut_counted, work_folder
from skyloom.sources.fragments import REF_KINDS, malformed, parse_fragments, well_formed
from skyloom.sources.people_xml import write_people
from skyloom.sources.stored import store
from skyloom.sources.tables import Tables

ship_by_value(__name__)

FIELDS = ["firstname", "surname", "gender", "children_number", "siblings_number"]

# A row with a name key says who holds that name since ``frag_id``; any other row is a fragment of a person.
GROUPING_SCHEMA = "component long, id string, name_key string, frag_id long, place int"


def _claims(traits: list) -> Iterator[tuple[str, str]]:
    """The keys under which a group with this id, first name and surname is found."""
    pid, first, last = traits
    if pid is not None:
        yield "id", pid
    if first is not None and last is not None:
        yield "name", f"{first} {last}"


def group_component(rows: pd.DataFrame) -> pd.DataFrame:
    """Group the fragments of one component; see the module's description for the rule."""
    component = int(rows["component"].iloc[0])
    rows = rows.sort_values("frag_id")[["frag_id", "id", "firstname", "surname"]]
    members, traits = [], []     # per group: its fragments in joining order; its id, first name and surname
    holder, since = {}, {}       # per key: the group that claimed it last, and the fragment that made it do so
    for frag, *stated in rows.itertuples(index=False, name=None):
        members.append({frag: None})
        traits.append([None if pd.isna(v) else v for v in stated])
        newest = len(members) - 1
        first, *others = [holder[k] for k in _claims(traits[newest]) if k in holder] + [newest]
        for group in others:
            members[first] |= members[group]
            traits[first] = [b if a is None else a for a, b in zip(traits[first], traits[group])]
        for key in _claims(traits[first]):
            holder[key], since[key] = first, frag
    found = []
    for (kind, key), group in holder.items():
        if kind == "name":
            found.append((component, traits[group][0], key, since[kind, key], None))
        else:
            found += [(component, key, None, frag, place) for place, frag in enumerate(members[group])]
    return pd.DataFrame(found, columns=["component", "id", "name_key", "frag_id", "place"])


def group_fragments(frags: DataFrame) -> DataFrame:
    """Rows of ``GROUPING_SCHEMA`` for all fragments, checkpointed."""
    keyed = frags.select("frag_id", "id", "firstname", "surname",
                         name_key(F.col("firstname"), F.col("surname")).alias("name_key"))
    item = F.col("frag_id").alias("item")
    links = (keyed.select(item, F.concat(F.lit("i:"), "id").alias("key"))
                  .unionByName(keyed.select(item, F.concat(F.lit("n:"), "name_key").alias("key"))))
    while True:
        component = components_by_shared_keys(keyed.select(item), links).withColumnRenamed("item", "frag_id")
        placed = cut(keyed.join(component, "frag_id"))
        groups = cut(placed.drop("name_key").groupBy("component").applyInPandas(group_component, GROUPING_SCHEMA))
        stated = placed.select("name_key", F.col("component").alias("_other")).distinct()
        bridges, found = cut_counted(groups.join(stated, "name_key")
                                           .where(F.col("component") != F.col("_other"))
                                           .select(F.col("component").alias("item"),
                                                   F.concat(F.lit("n:"), "name_key").alias("key")).distinct())
        if found == 0:
            return groups
        links = links.unionByName(bridges)


def _refs_of_kind(kind: str) -> Column:
    return F.transform(f"{kind}_refs", lambda ref: F.struct(F.lit(kind).alias("kind"), ref.alias("ref")))


class Consolidation:
    """The consolidation of one fragment table, with its intermediate DataFrames.

    ``prepare``, if given, changes the parsed fragments before they are merged.
    """

    def __init__(self, fragments: DataFrame, prepare: Callable[[DataFrame], DataFrame] = lambda parsed: parsed):
        self.parsed = cut(prepare(parse_fragments(fragments)))
        self.fragments = well_formed(self.parsed)
        groups = group_fragments(self.fragments)
        self.members = groups.where(F.col("name_key").isNull()).select("id", "frag_id", "place")
        contents = self.members.join(self.fragments.drop("id"), "frag_id")
        self.persons = cut(contents.groupBy("id").agg(
            *[F.min_by(f, F.when(F.col(f).isNotNull(), F.col("place"))).alias(f) for f in FIELDS]))
        stated = F.flatten(F.array(*[_refs_of_kind(k) for k in REF_KINDS]))
        self.people_refs = cut(contents.select("id", "frag_id", F.explode(stated).alias("r"))
                                       .groupBy("id", "r.kind", "r.ref").agg(F.min("frag_id").alias("frag_id")))
        self.name_index = (groups.where(F.col("name_key").isNotNull()).groupBy("name_key")
                                 .agg(F.max_by("id", "frag_id").alias("id")))

    @property
    def people(self) -> DataFrame:
        """One row per merged person: its fields and its sorted references of each kind."""
        refs = self.people_refs.groupBy("id").agg(
            *[F.array_sort(F.collect_set(F.when(F.col("kind") == k, F.col("ref")))).alias(f"{k}_refs")
              for k in REF_KINDS])
        none = F.array().cast(ArrayType(StringType()))
        return self.persons.join(refs, "id", "left").select(
            "id", *FIELDS, *[F.coalesce(f"{k}_refs", none).alias(f"{k}_refs") for k in REF_KINDS])

    def resolved(self) -> DataFrame:
        """Every reference with the id of the person it means; null when it means nobody."""
        refs = self.people_refs.withColumnRenamed("id", "person_id")
        ids = self.persons.select(F.col("id").alias("ref"), F.lit(True).alias("_is_id"))
        named = self.name_index.where(F.col("id").isNotNull()).select(
            F.col("name_key").alias("ref"), F.col("id").alias("_named"))
        out = (refs.join(ids, "ref", "left").join(named, "ref", "left")
                   .withColumn("target_id", F.when(F.col("_is_id"), F.col("ref")).otherwise(F.col("_named"))))
        return out.select("person_id", "kind", "ref", "frag_id", "target_id")

    def relations(self) -> DataFrame:
        """Resolved links labelled by the target's gender."""
        res = self.resolved().where(F.col("target_id").isNotNull()).select("person_id", "kind", "target_id").distinct()
        g = self.persons.select(F.col("id").alias("target_id"), F.lower(F.col("gender")).alias("_g"))
        labels = {"parent": ("father", "mother", "parent"), "spouse": ("husband", "wife", "spouse"),
                  "child": ("son", "daughter", "child"), "sibling": ("brother", "sister", "sibling")}
        label = None
        for kind, (m, f, o) in labels.items():
            expr = (F.when(F.col("_g") == "male", F.lit(m)).when(F.col("_g") == "female", F.lit(f))
                     .otherwise(F.lit(o)))
            label = F.when(F.col("kind") == kind, expr) if label is None else label.when(F.col("kind") == kind, expr)
        return (res.join(g, "target_id", "left")
                   .select("person_id", label.alias("label"), "target_id").distinct())

    def relative_gaps(self) -> DataFrame:
        """Declared numbers of children and siblings that differ from the relatives a person's own links name."""
        kinds = {"child": "children", "sibling": "siblings"}
        found = (self.resolved().where(F.col("kind").isin(*kinds) & (F.col("target_id") != F.col("person_id")))
                     .groupBy("person_id", "kind").agg(F.count_distinct("target_id").alias("found")))
        declared = self.persons.select(F.col("id").alias("person_id"), F.explode(F.array(
            *[F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("name"), F.col(f"{name}_number").alias("declared"))
              for kind, name in kinds.items()])).alias("d")).select("person_id", "d.*")
        return (declared.where(F.col("declared").isNotNull()).join(found, ["person_id", "kind"], "left")
                        .select("person_id", F.col("name").alias("kind"), "declared",
                                F.coalesce("found", F.lit(0)).cast(LongType()).alias("found"))
                        .where(F.col("declared") != F.col("found")))

    def document_rows(self) -> DataFrame:
        """One row per person: text fields ('' when missing) and the 12 relation slots."""
        rel = self.relations()
        single = ["father", "mother", "parent", "husband", "wife", "spouse"]
        many = ["son", "daughter", "child", "brother", "sister", "sibling"]
        slots = rel.groupBy(F.col("person_id").alias("id")).agg(
            *[F.min(F.when(F.col("label") == s, F.col("target_id"))).alias(s) for s in single],
            *[F.array_sort(F.collect_set(F.when(F.col("label") == s, F.col("target_id")))).alias(s)
              for s in many])
        empty = F.array().cast(ArrayType(StringType()))
        return (self.persons.select("id", "firstname", "surname", "gender")
                .join(slots, "id", "left")
                .select("id", F.coalesce("firstname", F.lit("")).alias("firstname"),
                        F.coalesce("surname", F.lit("")).alias("surname"),
                        F.coalesce("gender", F.lit("")).alias("gender"),
                        *single, *[F.coalesce(F.col(s), empty).alias(s) for s in many]))

    def rejects(self) -> DataFrame:
        """What the consolidation loses: malformed fragments, fragments that reach no person,
        and references that resolve to nobody (with the first fragment carrying them)."""
        bad = self.parsed.where(~F.col("ok")).select(
            "frag_id", F.lit("malformed").alias("kind"), F.lit(None).cast(StringType()).alias("person_id"),
            F.lit(None).cast(StringType()).alias("ref"))
        lost = self.fragments.join(self.members, "frag_id", "left_anti").select(
            "frag_id", F.lit("no_key").alias("kind"), F.lit(None).cast(StringType()).alias("person_id"),
            F.lit(None).cast(StringType()).alias("ref"))
        unresolved = (self.resolved().where(F.col("target_id").isNull())
                      .groupBy("person_id", "ref").agg(F.min("frag_id").alias("frag_id"))
                      .select("frag_id", F.lit("unresolved_ref").alias("kind"), "person_id", "ref"))
        return bad.unionByName(lost).unionByName(unresolved)


# ---------------------------------------------------------------- document checks

ID_PATTERN = r"^P[0-9]{6}\z"
SINGLE_SLOTS = ["parent", "father", "mother", "spouse", "husband", "wife"]
MANY_SLOTS = ["child", "son", "daughter", "sibling", "brother", "sister"]


def _slot_entries(rows: DataFrame, slot: str):
    """Array of (slot, value) for one slot column, whether it holds one id or an array of ids."""
    col = F.col(slot)
    if isinstance(rows.schema[slot].dataType, ArrayType):
        values = F.coalesce(col, F.array().cast(rows.schema[slot].dataType))
    else:
        values = F.array(col)
    return F.transform(values, lambda v: F.struct(F.lit(slot).alias("slot"), v.alias("v")))


def validate_document(rows: DataFrame, document: Sequence[str] = ()) -> DataFrame:
    """Schema-rule violations of a people document (one row per person), as rows.

    Rules: missing_id, bad_id, duplicate_id (each extra occurrence),
    unresolved_ref (a slot value that is no person's id), too_many (a single
    slot holding several ids, for documents whose single slots are arrays),
    and empty_document.

    ``rows`` may hold many documents, told apart by the columns ``document``; each
    is checked on its own, and one without any row can't be noticed here.
    """
    pid = F.col("id")
    none = F.lit(None).cast(StringType())

    def violation(person: Column, rule: str, detail: Column) -> list:
        return [*document, person.alias("person_id"), F.lit(rule).alias("rule"), detail.alias("detail")]

    missing = rows.where(pid.isNull() | (pid == "")).select(violation(pid, "missing_id", none))
    bad = rows.where(pid.isNotNull() & (pid != "") & ~pid.rlike(ID_PATTERN)).select(violation(pid, "bad_id", pid))
    dup = (rows.where(pid.isNotNull()).groupBy(*document, "id").agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") > 1)
               .select(*document, "id", F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_k"))
               .select(violation(pid, "duplicate_id", F.concat(F.lit("occurrence "), F.col("_k").cast("string")))))
    slots = [c for c in [*SINGLE_SLOTS, *MANY_SLOTS] if c in rows.columns]
    entries = rows.select(*document, pid.alias("person_id"), F.explode(F.flatten(F.array(
        *[_slot_entries(rows, c) for c in slots]))).alias("s"))
    refs = entries.select(*document, "person_id", "s.slot", "s.v").where(F.col("v").isNotNull())
    known = rows.where(pid.isNotNull()).select(*document, pid.alias("v")).distinct()
    unresolved = refs.join(known, [*document, "v"], "left_anti").select(
        violation(F.col("person_id"), "unresolved_ref", F.col("v")))
    too_many = (refs.where(F.col("slot").isin(*SINGLE_SLOTS)).groupBy(*document, "person_id", "slot")
                    .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                    .select(violation(F.col("person_id"), "too_many", F.col("slot"))))
    found = missing.unionByName(bad).unionByName(dup).unionByName(unresolved).unionByName(too_many)
    if document:
        return found
    return found.unionByName(rows.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 0)
                                 .select(violation(none, "empty_document", none)))


# ---------------------------------------------------------------- table-level entries

def read_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_formed(parse_fragments(Tables(spark, data_dir).person_fragments))


def merged_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return Consolidation(Tables(spark, data_dir).person_fragments).people


def resolved_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Consolidation(Tables(spark, data_dir).person_fragments).relations()


def consolidate_records(fragments: DataFrame, warehouse: str) -> DataFrame:
    """The whole job: quarantine, merge, report what was lost, validate, write the people document.

    Writes ``quarantine``, ``rejects``, ``violations`` and ``people_document``
    under ``warehouse`` and returns the document's rows.  A document that breaks a
    rule is not written; ``violations`` says why.
    """
    job = Consolidation(fragments)
    rows = cut(job.document_rows())
    malformed(job.parsed).write.mode("overwrite").parquet(f"{warehouse}/quarantine")
    job.rejects().write.mode("overwrite").parquet(f"{warehouse}/rejects")
    if store(validate_document(rows), f"{warehouse}/violations").isEmpty():
        write_people(rows, f"{warehouse}/people_document")
    return rows


def record_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the fragments into a fresh work folder and return the document's rows."""
    return consolidate_records(Tables(spark, data_dir).person_fragments, work_folder(spark, "consolidation"))


def consolidation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return Consolidation(Tables(spark, data_dir).person_fragments).rejects()


def declared_relative_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return Consolidation(Tables(spark, data_dir).person_fragments).relative_gaps()


def validate_people_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_document(Consolidation(Tables(spark, data_dir).person_fragments).document_rows())


def attribute_profile(fragments: DataFrame, k: int = 10) -> DataFrame:
    """Per attribute path of the well-formed fragments, the ``k`` most frequent values
    (ties by value, binary order).

    Values are counted with a partial aggregation; the per-path top-k filter on
    ``row_number`` lets Spark cut each path to ``k`` rows before the final
    shuffle, so a path with millions of distinct values (ids) stays cheap.
    """
    from pyspark.sql import Window
    from skyloom.sources.fragments import fragment_attributes
    counts = fragment_attributes(fragments).groupBy("path", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("path").orderBy(F.col("n").desc(), F.col("value").cast("binary"))
    return (counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
                  .select("path", "value", F.col("n").cast(LongType())))


def profile_paths(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return attribute_profile(Tables(spark, data_dir).person_fragments, k)


def fragment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fragments that are not well-formed XML: frag_id, source_file, reason."""
    return malformed(parse_fragments(Tables(spark, data_dir).person_fragments))
