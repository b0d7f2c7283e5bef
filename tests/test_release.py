"""Release of people documents per source file, and the family tree, against plain models."""

from __future__ import annotations

from skyloom.operators.frontier import closure
from skyloom.plans import ancestry, people, release
from skyloom.sources.people_xml import read_people_records
from skyloom.sources.tables import Tables
from tests.test_people import HAND


def _fragments(spark, files):
    rows = [(file, xml) for file, xmls in files.items() for xml in xmls]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "frag_id long, source_file string, xml string")


def _ids(spark, folder, file):
    return {r["_id"] for r in read_people_records(spark, f"{folder}/documents/source_file={file}").collect()}


def test_each_file_equals_its_own_consolidation(spark, sf001):
    fragments = Tables(spark, sf001).person_fragments
    rows = release.documents_by_source(fragments)
    got = {(r.source_file, str(r[1:])) for r in rows.collect()}
    files = [r.source_file for r in fragments.select("source_file").distinct().collect()]
    want = set()
    for file in files:
        alone = people.Consolidation(fragments.where(fragments.source_file == file)).document_rows()
        want |= {(file, str(tuple(r))) for r in alone.select(rows.columns[1:]).collect()}
    assert len(files) > 1 and got == want


def test_a_held_file_keeps_its_earlier_document(spark, scratch):
    # made-up records; the id of 'P1' is too short
    wrong = '<person id="P1"><firstname>A</firstname></person>'
    first = release.release_documents(_fragments(spark, {"a.xml": HAND, "b: é.xml": HAND[:1], "c.xml": HAND[-1:]}), scratch)
    assert {tuple(r) for r in first.collect()} == {("a.xml", 3, 0, "published"), ("b: é.xml", 1, 0, "published"),
                                                   ("c.xml", 0, 1, "held")}
    assert _ids(spark, scratch, "a.xml") == {"P000001", "P000002", "P000003"}
    second = release.release_documents(_fragments(spark, {"a.xml": [*HAND, wrong], "d.xml": HAND[2:3]}), scratch)
    assert {tuple(r) for r in second.collect()} == {("a.xml", 4, 1, "held"), ("d.xml", 1, 0, "published")}
    assert _ids(spark, scratch, "a.xml") == {"P000001", "P000002", "P000003"} and _ids(spark, scratch, "d.xml") == {"P000002"}
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/violations").collect()] == [("a.xml", "P1", "bad_id", "P1")]


def _walk(edges):
    """Fewest steps from every node to all that it reaches, one node at a time."""
    found = {}
    for start in {a for a, _ in edges}:
        level, steps = {start}, 0
        while level:
            level, steps = {b for a, b in edges if a in level and (start, b) not in found}, steps + 1
            found |= {(start, b): steps for b in level}
    return found


def test_closure_with_cycles(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (1, 4), (5, 6), (6, 5), (1, 2)]
    got = closure(spark.createDataFrame(edges, "a int, b int"), "a", "b", "n").collect()
    assert len(got) == len({(r.a, r.b) for r in got}) and {(r.a, r.b): r.n for r in got} == _walk(edges)


def test_ancestors_of_stored_people(spark, sf001):
    job = people.Consolidation(Tables(spark, sf001).person_fragments)
    whole = {r.id for r in job.persons.collect() if r.firstname and r.surname and r.gender in ("male", "female")}
    edges = set()
    for person, label, target in job.relations().collect():
        if label in ("father", "mother", "parent"):
            edges.add((person, target))
        elif label in ("son", "daughter", "child"):
            edges.add((target, person))
    edges = {(a, b) for a, b in edges if a != b and {a, b} <= whole}
    got = ancestry.ancestors(spark, sf001).collect()
    assert edges and {(r.person_id, r.ancestor_id): r.generations for r in got} == _walk(edges)
