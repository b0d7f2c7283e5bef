"""People normalization: staging round trip, SQL cross-checks over staged tables, serial pair model."""

from __future__ import annotations

import os
import random

import duckdb
import pytest

from skyloom.plans import normalize, people
from skyloom.sources import people_xml
from tests.compare import assert_same
from tests.test_people import HAND, _frames

NORMALIZED_SQL = {
    "person": """SELECT id, firstname, surname, gender = 'male' AS gender FROM raw_person
                 WHERE firstname <> '' AND surname <> '' AND gender IN ('male', 'female')""",
    "parent_of": """SELECT DISTINCT r.ref_id AS parent_id, r.person_id AS child_id FROM raw_relation r
                    WHERE r.relation_type IN ('parent', 'father', 'mother') AND r.ref_id <> r.person_id
                      AND r.ref_id IN (SELECT id FROM p) AND r.person_id IN (SELECT id FROM p)""",
    "sibling_of": """SELECT DISTINCT least(person_id, ref_id) AS person1_id, greatest(person_id, ref_id) AS person2_id
                     FROM raw_relation WHERE relation_type IN ('sibling', 'brother', 'sister')
                       AND person_id <> ref_id AND person_id IN (SELECT id FROM p) AND ref_id IN (SELECT id FROM p)""",
    "quality": """SELECT count(*) AS total_raw,
                         count(*) FILTER (WHERE firstname = '' OR surname = '') AS missing_names,
                         count(*) FILTER (WHERE gender NOT IN ('male', 'female')) AS invalid_gender
                  FROM raw_person""",
}


@pytest.fixture(scope="module")
def staged(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    work = normalize.work_folder(spark, "test")
    normalize.export_document(spark, d, f"{work}/doc", files=3)
    raw_person, raw_relation = normalize.load_staging(spark, f"{work}/doc", f"{work}/wh")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_person AS SELECT * FROM read_parquet('{work}/wh/raw_person/*.parquet')")
    con.execute(f"CREATE VIEW raw_relation AS SELECT * FROM read_parquet('{work}/wh/raw_relation/*.parquet')")
    con.execute(f"CREATE VIEW p AS {NORMALIZED_SQL['person']}")
    return raw_person, raw_relation, con, d


def test_document_round_trip(spark, staged):
    raw_person, raw_relation, _, d = staged
    doc = people.Consolidation(spark.read.parquet(f"{d}/person_fragments.parquet")).document_rows()
    assert raw_person.count() == doc.count()
    slots = sum(r.n for r in doc.selectExpr(
        "(size(son) + size(daughter) + size(child) + size(brother) + size(sister) + size(sibling)"
        " + cast(father is not null as int) + cast(mother is not null as int) + cast(parent is not null as int)"
        " + cast(husband is not null as int) + cast(wife is not null as int) + cast(spouse is not null as int))"
        " AS n").collect())
    assert raw_relation.count() == slots


@pytest.mark.parametrize("table", ["person", "parent_of", "sibling_of"])
def test_tables_match_sql(staged, table):
    raw_person, raw_relation, con, _ = staged
    n = normalize.Normalization(raw_person, raw_relation)
    assert_same(getattr(n, table), con, NORMALIZED_SQL[table])


def test_quality_matches_sql(staged):
    raw_person, _, con, _ = staged
    assert_same(normalize.raw_quality(raw_person), con, NORMALIZED_SQL["quality"])


def test_spouses_and_violations(staged):
    raw_person, raw_relation, _, _ = staged
    n = normalize.Normalization(raw_person, raw_relation)
    pairs = sorted((r.person1_id, r.person2_id) for r in n.spouse_candidates.collect())
    kept = sorted((r.person1_id, r.person2_id) for r in n.spouse_of.collect())
    assert kept == serial_unique(pairs)
    violations = normalize.constraint_violations(**n.tables()).collect()
    assert violations == []


def serial_unique(pairs):
    left, right, kept = set(), set(), []
    for a, b in sorted(pairs):
        if a in left or b in right:
            continue
        left.add(a)
        right.add(b)
        kept.append((a, b))
    return kept


def test_unique_pairs_random_against_serial(spark):
    rng = random.Random(7)
    for _ in range(3):
        pairs = sorted({(f"P{rng.randrange(12):02d}", f"P{rng.randrange(12):02d}") for _ in range(40)})
        pairs = [(a, b) for a, b in pairs if a < b]
        df = spark.createDataFrame(pairs, "person1_id string, person2_id string")
        got = sorted((r.person1_id, r.person2_id) for r in normalize.unique_pairs(df).collect())
        assert got == serial_unique(pairs)
    hand = spark.createDataFrame([("1", "2"), ("1", "3"), ("2", "3")], "person1_id string, person2_id string")
    assert sorted(tuple(r) for r in normalize.unique_pairs(hand).collect()) == [("1", "2"), ("2", "3")]


def test_hand_case_normalizes_to_two_people(spark, scratch):
    doc = people.Consolidation(_frames(spark, HAND)).document_rows()
    people_xml.write_people(doc, f"{scratch}/doc")
    counts = {r.table_name: r.rows for r in normalize.normalize_people(spark, f"{scratch}/doc",
                                                                     f"{scratch}/wh").collect()}
    assert counts["person"] == 2 and counts["spouse_of"] == 1 and counts["parent_of"] == 0
    assert counts["sibling_of"] == 0
    q = normalize.raw_quality(spark.read.parquet(f"{scratch}/wh/raw_person")).collect()[0]
    assert (q.total_raw, q.missing_names, q.invalid_gender) == (3, 0, 1)


def test_constraint_rules_and_cascade(spark):
    person = spark.createDataFrame([("P000001", "A", "B", True), ("P000001", "A", "B", True),
                                    ("X", "A" * 101, "B", False)],
                                   "id string, firstname string, surname string, gender boolean")
    parent = spark.createDataFrame([("P000001", "P000001"), ("P000009", "P000001")], "parent_id string, child_id string")
    spouse = spark.createDataFrame([("P000001", "X"), ("P000001", "P000002")], "person1_id string, person2_id string")
    sibling = spark.createDataFrame([("X", "P000001")], "person1_id string, person2_id string")
    got = {(r.table_name, r.rule, r.row_key) for r in
           normalize.constraint_violations(person, parent, spouse, sibling).collect()}
    assert ("person", "id_format", "X") in got and ("person", "duplicate_key", "P000001") in got
    assert ("person", "name_length", "X") in got and ("parent_of", "self_link", "P000001|P000001") in got
    assert ("parent_of", "unknown_person", "P000009|P000001") in got
    assert ("sibling_of", "order", "X|P000001") in got
    assert ("spouse_of", "duplicate_person1", "P000001|X") in got
    assert ("spouse_of", "unknown_person", "P000001|P000002") in got
    ids = spark.createDataFrame([("P000001",), ("NOPE",)], "id string")
    after = normalize.delete_people({"person": person, "parent_of": parent, "spouse_of": spouse,
                                     "sibling_of": sibling}, ids)
    assert after["person"].count() == 1 and after["parent_of"].count() == 0
    assert after["spouse_of"].count() == 0 and after["sibling_of"].count() == 0


def test_spouses_of_one_gender(spark, sf001):
    gender = {r.id: r.gender for r in normalize.normalized_persons(spark, sf001).collect()}
    pairs = normalize.unique_spouse_pairs(spark, sf001).collect()
    want = {(r.person1_id, r.person2_id, gender[r.person1_id]) for r in pairs if gender[r.person1_id] == gender[r.person2_id]}
    assert {tuple(r) for r in normalize.spouse_gender_conflicts(spark, sf001).collect()} == want
    people_of = spark.createDataFrame([("a", True), ("b", True), ("c", False), ("d", None), ("e", None)], "id string, gender boolean")
    couples = spark.createDataFrame([("a", "b"), ("a", "c"), ("d", "e"), ("a", "x")], "person1_id string, person2_id string")
    assert [tuple(r) for r in normalize.same_attribute_pairs(couples, people_of).collect()] == [("a", "b", True)]
