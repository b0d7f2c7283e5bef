"""Dirty person fragments: one partial ``<person>`` XML record per row.

A small helper lists what a fragment states, one fact for each attribute and
each leaf text, in document order; a malformed fragment gives its reason
instead.  The fields are then Spark expressions over the list.

Field rules (tags match by local name at any depth inside the person):

* id: ``person/@id``, overridden by any ``id/@value`` (the last one wins);
* full_name: ``person/@name``;
* firstname: ``firstname/@value``, else the text of ``firstname`` or ``first``;
* surname: ``surname/@value``, else the text of ``surname``, ``family-name``, ``family``;
* gender: ``gender/@value``, else its text; m/male and f/female canonicalised;
* spouse refs: ``@value`` of husband, wife, spouce (except NONE) and their texts;
* parent refs: ``parent/@value`` (except UNKNOWN), texts of father and mother;
* child refs: ``son/@id``, ``daughter/@id``, texts of child;
* sibling refs: ``siblings/@val`` split on white space, texts of brother and sister;
* declared counts: integer ``@value`` of children-number and siblings-number.

Within a fragment the last non-empty attribute wins, else the first non-empty
text.  Only leaf elements have text (text around child elements is ignored).
Values are stripped of U+0000..U+0020 at both ends; empty becomes null.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from skyloom._shipping import ship_by_value
from skyloom.functions import canonical_gender, strip_to_null

ship_by_value(__name__)

REF_KINDS = ("spouse", "parent", "child", "sibling")
FACT = StructType().add("path", "string").add("tag", "string").add("attribute", "string").add("value", "string").add(
    "own", "boolean")
FACTS = StructType().add("error", "string").add("facts", ArrayType(FACT))


def facts(xml: str) -> list[tuple]:
    """(path, tag, attribute, value, own) in document order; the attribute of a leaf text is null.

    ``own`` marks what the first person element holds.  Open elements are kept
    in a list, so nesting of any depth is fine.
    """
    def plain(name: str) -> str:
        return name.rpartition("}")[2]

    found, names, person, ended = [], [], 0, False
    reader = ET.XMLPullParser(("start", "end"))
    reader.feed(xml)
    reader.close()
    for event, element in reader.read_events():
        if event == "start":
            names.append(plain(element.tag))
            if not person and not ended and names[-1] == "person":
                person = len(names)
            path = "/".join(names)
            found += [(path, names[-1], plain(k), v, person > 0) for k, v in element.items()]
        else:
            if element.text and not len(element):
                found.append(("/".join(names), names[-1], None, element.text, person > 0))
            if len(names) == person:
                person, ended = 0, True
            names.pop()
    return found


@F.pandas_udf(FACTS)
def _facts(xml: pd.Series) -> pd.DataFrame:
    rows = []
    for text in xml:
        try:
            rows.append((None, facts(text)))
        except (ET.ParseError, TypeError, ValueError) as problem:
            rows.append((f"malformed: {problem}", []))
    return pd.DataFrame(rows, columns=["error", "facts"])


def _stated(tags: tuple[str, ...], attribute: str | None) -> Column:
    """Cleaned, non-empty values that the person states by an attribute (null: by leaf text) of some tags."""
    of = F.filter("facts", lambda f: f["own"] & f["tag"].isin(*tags) & f["attribute"].eqNullSafe(F.lit(attribute)))
    return F.filter(F.transform(of, lambda f: strip_to_null(f["value"])), lambda v: v.isNotNull())


def _last(values: Column) -> Column:
    return F.try_element_at(values, F.lit(-1))


def _field(tag: str, *text_tags: str) -> Column:
    """The last value attribute of a tag, else the first text of the tag or its other spellings."""
    return F.coalesce(_last(_stated((tag,), "value")), F.try_element_at(_stated((tag, *text_tags), None), F.lit(1)))


def _count(tag: str) -> Column:
    value = _last(_stated((tag,), "value"))
    return F.when(value.rlike("^[+-]?[0-9]+$"), value.try_cast("int"))


def _refs(*parts: Column) -> Column:
    return F.array_sort(F.array_distinct(F.concat(*parts)))


def _fields() -> dict[str, Column]:
    spouses = ("husband", "wife", "spouce")
    return {
        "id": F.coalesce(_last(_stated(("id",), "value")), F.try_element_at(_stated(("person",), "id"), F.lit(1))),
        "full_name": F.try_element_at(_stated(("person",), "name"), F.lit(1)),
        "firstname": _field("firstname", "first"),
        "surname": _field("surname", "family-name", "family"),
        "gender": canonical_gender(_field("gender")),
        "children_number": _count("children-number"),
        "siblings_number": _count("siblings-number"),
        "spouse_refs": _refs(F.filter(_stated(spouses, "value"), lambda v: F.upper(v) != "NONE"),
                             _stated(spouses, None)),
        "parent_refs": _refs(F.filter(_stated(("parent",), "value"), lambda v: F.upper(v) != "UNKNOWN"),
                             _stated(("father", "mother"), None)),
        "child_refs": _refs(_stated(("son", "daughter"), "id"), _stated(("child",), None)),
        "sibling_refs": _refs(F.filter(F.flatten(F.transform(_stated(("siblings",), "val"), lambda v: F.split(v, r"\s+"))),
                                       lambda v: v != ""), _stated(("brother", "sister"), None)),
    }


FRAGMENT_COLUMNS = ["frag_id", "id", "full_name", "firstname", "surname", "gender", "children_number",
                    "siblings_number", *[f"{k}_refs" for k in REF_KINDS]]


def parse_fragments(fragments: DataFrame) -> DataFrame:
    """All fragments with ``ok``/``error`` and the parsed fields (null when malformed)."""
    ok = F.col("error").isNull()
    read = fragments.select("frag_id", "source_file", _facts("xml").alias("f")).select("frag_id", "source_file", "f.*")
    return read.select("frag_id", "source_file", ok.alias("ok"), "error",
                       *(F.when(ok, c).alias(name) for name, c in _fields().items()))


def well_formed(parsed: DataFrame) -> DataFrame:
    """One row per well-formed fragment with the cleaned fields."""
    return parsed.where(F.col("ok")).select(*FRAGMENT_COLUMNS)


def malformed(parsed: DataFrame) -> DataFrame:
    """Quarantine: fragments that are not well-formed XML, with the reason."""
    return parsed.where(~F.col("ok")).select("frag_id", "source_file", F.col("error").alias("reason"))


def fragment_attributes(fragments: DataFrame) -> DataFrame:
    """(frag_id, path, value) for every attribute of every well-formed fragment."""
    stated = fragments.select("frag_id", F.explode(_facts("xml")["facts"]).alias("a")).where("a.attribute is not null")
    return stated.select("frag_id", F.concat("a.path", F.lit("/@"), "a.attribute").alias("path"), "a.value")
