"""Record consolidation: the component-wise fold equals one serial fold of all fragments."""

from __future__ import annotations

import os
import random
from collections import Counter
from xml.etree import ElementTree

import pytest

from skyloom.plans import people
from skyloom.sources import fragments as fr

# Invented records for the test, not real people.
HAND = [
    '<person id="P000001"><firstname value=" Ada "/><surname>Stone</surname><gender>F</gender></person>',
    '<person><fullname><first>Ada</first><family>Stone</family></fullname>'
    '<spouce value="Bo Stone"/><children><son id="P000003"/></children></person>',
    '<person><id value="P000002"/><firstname>Bo</firstname><surname value="Stone"/>'
    '<gender value="male"/><wife value="P000001"/><parent value="UNKNOWN"/></person>',
    '<person id="P000003"><firstname>Cy</firstname><family-name>Stone</family-name>'
    '<mother>Ada Stone</mother><father>Bo  Stone</father><siblings val="P999998 P999999"/>'
    '<spouce value="NONE"/><children-number value="x"/></person>',
    '<person name="Cy Stone"><gender>M</gender></person>',
    '<person id="P000004"><firstname>Broken',
]


def _frames(spark, xmls):
    return spark.createDataFrame([(i, "made-up.xml", x) for i, x in enumerate(xmls)],
                                 "frag_id long, source_file string, xml string")


FIELDS = ["id", "firstname", "surname", "gender", "children_number", "siblings_number"]


def said(group, field):
    """The first stated value of a field among the fragments of a group."""
    return next((f[field] for f in group if f[field] is not None), None)


def full_name(group):
    names = said(group, "firstname"), said(group, "surname")
    return None if None in names else " ".join(names)


def grouped_one_by_one(rows):
    """Brute force: a group is the list of its fragments, and every value is looked up in that list."""
    ids, names = {}, {}
    for row in sorted(rows, key=lambda r: r["frag_id"]):
        group = ids.get(row["id"])
        namesakes = names.get(full_name([row]))
        if group is None:
            group = [] if namesakes is None else namesakes
        elif namesakes is not None and namesakes is not group:
            group.extend(namesakes)
        group.append(row)
        if said(group, "id") is not None:
            ids[said(group, "id")] = group
        if full_name(group) is not None:
            names[full_name(group)] = group
    return ids, names


def _as_person(group):
    refs = [sorted({ref for f in group for ref in f[f"{k}_refs"]}) for k in fr.REF_KINDS]
    return [said(group, f) for f in FIELDS] + refs


def _assert_grouped(c):
    ids, names = grouped_one_by_one([r.asDict() for r in c.fragments.collect()])
    columns = FIELDS + [f"{k}_refs" for k in fr.REF_KINDS]
    assert {r["id"]: [r[k] for k in columns] for r in c.people.collect()} == {i: _as_person(g) for i, g in ids.items()}
    assert {r.name_key: r.id for r in c.name_index.collect()} == {n: said(g, "id") for n, g in names.items()}
    kept = {f["frag_id"] for g in ids.values() for f in g}
    lost = {r.frag_id for r in c.rejects().where("kind = 'no_key'").collect()}
    assert lost == {r.frag_id for r in c.fragments.collect()} - kept


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_equal_fragments_grouped_one_by_one(spark, folder):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "person_fragments.parquet"))
    _assert_grouped(people.Consolidation(table))


def test_namesakes_and_names_put_together_from_parts(spark):
    # made-up records with few ids and names, so that groups meet, part and take over each other's names
    rng = random.Random(5)

    def part(tag, values):
        v = rng.choice(values)
        return "" if v is None else f"<{tag}>{v}</{tag}>"

    xmls = []
    for _ in range(150):
        pid = rng.choice([None, *[f"P{n:06d}" for n in range(25)]])
        xmls.append("<person" + (f' id="{pid}"' if pid else "") + ">" + part("firstname", [None, *"ABCDEFGH"])
                    + part("surname", [None, *"STUVWXYZ"]) + part("gender", [None, "M", "F"])
                    + f'<siblings val="P{rng.randrange(25):06d}"/></person>')
    _assert_grouped(people.Consolidation(_frames(spark, xmls)))


def test_hand_case(spark):
    c = people.Consolidation(_frames(spark, HAND))
    doc = {r.id: r for r in c.document_rows().collect()}
    assert sorted(doc) == ["P000001", "P000002", "P000003"]
    assert doc["P000001"].gender == "female" and doc["P000001"].husband == "P000002"
    assert doc["P000001"].child == ["P000003"] and doc["P000001"].son == []
    assert doc["P000002"].wife == "P000001"
    assert doc["P000003"].gender == "" and doc["P000003"].mother == "P000001" and doc["P000003"].father is None
    rejects = {(r.kind, r.person_id, r.ref) for r in c.rejects().collect()}
    assert ("malformed", None, None) in rejects and ("no_key", None, None) in rejects
    assert ("unresolved_ref", "P000003", "Bo  Stone") in rejects
    assert ("unresolved_ref", "P000003", "P999999") in rejects
    assert people.validate_document(c.document_rows()).count() == 0


def test_document_rules(spark):
    rows = spark.createDataFrame(
        [("P000001", "P000009", ["P000002"]), ("P000001", None, []), ("X1", None, None), ("", None, None)],
        "id string, father string, son array<string>")
    got = {(r.person_id, r.rule, r.detail) for r in people.validate_document(rows).collect()}
    assert ("P000001", "duplicate_id", "occurrence 2") in got
    assert ("X1", "bad_id", "X1") in got and ("", "missing_id", None) in got
    assert ("P000001", "unresolved_ref", "P000009") in got and ("P000001", "unresolved_ref", "P000002") in got
    empty = spark.createDataFrame([], "id string, father string")
    assert [r.rule for r in people.validate_document(empty).collect()] == ["empty_document"]


def test_parse_rules(spark):
    deep = "<person>" + "<a>" * 50_000  # cut off
    rows = _frames(spark, [('<person id=" P1 "><firstname>A</firstname><firstname value="B"/>'
                          '<x><first>C</first></x><gender>mAlE</gender><siblings val=" P2\tP3  "/>'
                          '<children-number value=" 7 "/><siblings-number value="1.5"/></person>'),
                           "<person><a></person>", deep])
    p, *broken = fr.parse_fragments(rows).orderBy("frag_id").collect()
    assert p["id"] == "P1" and p["firstname"] == "B" and p["gender"] == "male"
    assert p["sibling_refs"] == ["P2", "P3"] and p["children_number"] == 7 and p["siblings_number"] is None
    assert [r.ok for r in broken] == [False, False]


def test_relative_gaps(spark):
    # made-up records: a number that is right, one too high, one that is no number, and a link to oneself
    c = people.Consolidation(_frames(spark, [
        '<person id="P000001"><firstname>A</firstname><surname>B</surname><children-number value="1"/>'
        '<siblings-number value="2"/><son id="P000002"/><siblings val="P000001 P000002"/></person>',
        '<person id="P000002"><firstname>C</firstname><surname>B</surname><children-number value="two"/>'
        '<siblings-number value="3"/></person>']))
    got = {(r.person_id, r.kind, r.declared, r.found) for r in c.relative_gaps().collect()}
    assert got == {("P000001", "siblings", 2, 1), ("P000002", "siblings", 3, 0)}


def test_profile_equals_plain_counting(spark, sf001):
    def attributes(element, path):
        for name, value in element.attrib.items():
            yield f"{path}/@{name}", value
        for child in element:
            yield from attributes(child, f"{path}/{child.tag}")

    counts = {}
    for row in spark.read.parquet(f"{sf001}/person_fragments.parquet").collect():
        try:
            root = ElementTree.fromstring(row.xml)
        except ElementTree.ParseError:
            continue
        for path, value in attributes(root, root.tag):
            counts.setdefault(path, Counter())[value] += 1
    want = {(path, value, n) for path, found in counts.items()
            for value, n in sorted(found.items(), key=lambda x: (-x[1], x[0].encode()))[:4]}
    assert {tuple(r) for r in people.profile_paths(spark, sf001, k=4).collect()} == want
