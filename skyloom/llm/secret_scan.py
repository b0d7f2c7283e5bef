"""Secrets in texts: sure patterns, and weak ones that other parts of a credential confirm.

An isolated random-looking string is weak evidence: it may be a checksum.  It is
reported only when the rest of a usable credential stands near it: an access
id, which is enough by itself, or the name of a user and an endpoint.

The parts are joined on intervals.  A text is divided into cells as wide as the
reach of a credential; a part stands in every cell that it touches, and a weak
candidate looks into its own cells and the two beside them.  Parts do not
overlap, so a cell holds few of them however long the text is or however many
secrets it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm.spans import chunks, labelled, let, listed, matches, piece, row_key, scan, uncovered
from skyloom.operators.frontier import cut
from skyloom.sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"
SURE = ("assign", "access", "hex")

IDENTIFIER = r"""(?i)(?<![a-z0-9])(?:user(?:name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
ENDPOINT = r"""[a-z][a-z0-9+]{1,15}://[^\x00-\x20"'<>]{4,}"""
# A value may follow an assignment sign directly; in it, such signs are padding at the end.  A name before one is no value.
RANDOM = r"""(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+(?:=++(?!["']?[A-Za-z0-9+/_-])|(?!=))"""
REACH = 400
MASK = "<secret>"


def sure_spans(text: Column) -> dict[str, Column]:
    """Spans of each sure kind; a match whose value is too short is dropped."""
    return {
        "assign": F.filter(matches(text, ASSIGN),
                           lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 8),
        "access": F.filter(matches(text, ACCESS), lambda s: s["end"] - s["start"] >= 16),
        "hex": matches(text, HEX),
    }


def weak_spans(text: Column) -> Column:
    """Spans of random-looking values: long ones with digits and letters of both cases."""
    return F.filter(matches(text, RANDOM), lambda s: F.regexp_like(s["value"], F.lit("[0-9]"))
                    & F.regexp_like(s["value"], F.lit("[A-Z]")) & F.regexp_like(s["value"], F.lit("[a-z]")))


def secret_spans(docs: DataFrame) -> DataFrame:
    """(row, assign, access, hex, linked) per row of ``docs(doc_id, text)``: arrays of (start, rank, end, kind).

    Null texts count as empty.  ``row`` is struct(doc_id, key), where ``key``
    tells rows with equal or no ids apart by their text.  ``linked`` holds the weak
    candidates that other parts confirm and that no sure span overlaps.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct("doc_id", row_key(text).alias("key")).alias("row"), text.alias("_text"))
    found = {kind: labelled(spans, kind, i) for i, (kind, spans) in enumerate(sure_spans(F.col("_text")).items())}
    parts = {"weak": labelled(weak_spans(F.col("_text")), "linked", len(SURE)),
             "names": labelled(matches(F.col("_text"), IDENTIFIER), "name", 0),
             "endpoints": labelled(matches(F.col("_text"), ENDPOINT), "endpoint", 0)}
    rows = cut(rows.select("row", *(c.alias(k) for k, c in (found | parts).items())))
    return (rows.select("row", *SURE).join(_confirmed(rows), "row", "left")
                .withColumn("linked", F.coalesce("linked", F.array().cast(rows.schema["weak"].dataType))))


def _confirmed(rows: DataFrame) -> DataFrame:
    """Weak candidates with an access id, or a name and an endpoint, within reach, gathered by row."""
    def by_cell(spans: str) -> DataFrame:
        part = rows.select("row", F.explode(spans).alias("p"))
        cells = F.sequence(F.floor(F.col("p.start") / REACH), F.floor(F.col("p.end") / REACH))
        return part.select("row", F.explode(cells).alias("cell"), F.col("p.start").alias("from"), F.col("p.end").alias("to"))

    # sure spans count only where a weak one could overlap them
    spans = (rows.where(F.size("weak") > 0).select("row", F.explode(F.concat(*SURE, "weak")).alias("span")).distinct()
                 .select("row", "span.*"))
    weak = (uncovered(spans, F.col("rank") < len(SURE)).where(F.col("rank") == len(SURE))
            .select("row", F.struct("start", "rank", "end", "kind").alias("span")))

    def beside(weak: DataFrame, part: DataFrame) -> DataFrame:
        near = weak.withColumn("cell", F.explode(F.sequence(F.floor(F.col("span.start") / REACH) - 1,
                                                            F.floor(F.col("span.end") / REACH) + 1)))
        within = ((part["from"] - F.col("span.end") <= REACH) & (F.col("span.start") - part["to"] <= REACH))
        return near.join(part, [near["row"] == part["row"], near["cell"] == part["cell"], within], "left_semi") \
                   .drop("cell").distinct()

    named = beside(beside(weak, by_cell("names")), by_cell("endpoints"))
    weak = beside(weak, by_cell("access")).unionByName(named).distinct()
    return weak.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("linked"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and places of the secrets in every row of ``docs(doc_id, text)``, ordered by place."""
    rows = secret_spans(docs)
    sure = F.array_sort(F.concat(*SURE))
    return rows.select("row.doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in SURE),
                       F.sha2(listed(sure), 256).alias("base_sha256"),
                       listed(F.array_sort(F.concat(*SURE, "linked"))).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(read_table(spark, data_dir, "documents"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by ``MASK``; all rows and columns stay.

    ``n_chars`` is counted anew where there is such a column.  Texts without a
    secret, null ones included, stay as they are.
    """
    text = F.coalesce("text", F.lit(""))
    linked = secret_spans(docs).where(F.size("linked") > 0).select("row", "linked").dropDuplicates(["row"])
    rows = docs.select(F.struct("*").alias("doc"), F.struct("doc_id", row_key(text).alias("key")).alias("row"))
    rows = rows.join(linked, "row", "left").select("doc", _masked(F.coalesce("doc.text", F.lit("")), F.col("linked"))
                                                   .alias("masked"))
    fresh = {"text": F.coalesce("masked", "doc.text")}
    if "n_chars" in docs.columns:
        counted = F.length("masked").cast(docs.schema["n_chars"].dataType)
        fresh["n_chars"] = F.when(F.col("masked").isNull(), F.col("doc.n_chars")).otherwise(counted)
    return rows.select(*(fresh.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def _masked(text: Column, linked: Column) -> Column:
    """The text with the spans of all kinds replaced; null if there are none.  Overlapping spans make one mask."""
    spans = F.array_sort(F.concat(*(labelled(s, k, i) for i, (k, s) in enumerate(sure_spans(text).items())),
                                  F.coalesce(linked, F.array())))

    def replaced(found: Column) -> Column:
        def cut_out(chunked: Column) -> Column:
            kept = scan(found, lambda at, s: F.struct(
                F.greatest(at, s["end"]).alias("at"),
                F.when(s["start"] >= at, F.concat(piece(chunked, at, s["start"]), F.lit(MASK))).alias("out")), "string")
            rest = piece(chunked, F.array_max(F.transform(found, lambda s: s["end"])), F.length(text))
            return F.concat(F.array_join(kept, ""), rest)
        return F.when(F.size(found) > 0, let(chunks(text), cut_out))

    return let(spans, replaced)
