"""Families against a walk over the staged relations."""

from __future__ import annotations

import os

import pytest

from skyloom.plans import normalize


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_families_equal_a_walk(spark, folder):
    raw_person, raw_relation = normalize._staged(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    person = normalize.complete_people(raw_person)
    near = {r.id: set() for r in person.collect()}
    for r in raw_relation.collect():
        if r.person_id in near and r.ref_id in near:
            near[r.person_id].add(r.ref_id)
            near[r.ref_id].add(r.person_id)
    want = set()
    for start in near:
        family, todo = {start}, [start]
        while todo:
            new = near[todo.pop()] - family
            family |= new
            todo += new
        want.add((start, min(family), len(family)))
    got = [tuple(r) for r in normalize.families(raw_relation, person).collect()]
    assert len(got) == len(want) and set(got) == want
