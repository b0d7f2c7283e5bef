"""Personal data in texts: strict patterns, and further spans judged by weak labelers.

Strict patterns with checks (ranges, check digits, lengths) always count.  Other
candidates, such as numbers in unusual formats, spelled-out addresses or titled
names, have no rule that is right by itself.  Four weak labelers vote on every
candidate, the strict ones included: the patterns, a gazetteer of telling words
inside the span, the words before it that speak for it, and those against it.

How reliable each labeler is follows from how often they agree, by expectation
maximisation over the counts of vote patterns (at most 3 ** 4).  The resulting
probabilities train a span classifier on the span's form and context, which
decides about the candidates.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm.spans import chunks, labelled, let, listed, matches, piece, row_key, uncovered
from skyloom.operators.frontier import cut
from skyloom.sources.tables import read_table

LOCAL = "A-Za-z0-9._%+-"
# Possessive repeats and the tests of what stands before keep long runs of letters or digits linear.
EMAIL = rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SURE = ("email", "ip", "card", "phone")

# Numbers in other formats, spelled-out mail addresses, and names after a title.
LOOSE = (r"(?<![0-9A-Za-z+.(-])\(?[0-9][0-9\x20()./-]{6,30}[0-9](?![0-9A-Za-z])"
         r"|[A-Za-z0-9._-]{2,40}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{2,40}(?:\x20?[(\[]dot[)\]]\x20?|\.)[a-z]{2,10}"
         r"|\b(?:Mr|Mrs|Ms|Dr)\.?\x20[A-Z][a-z]{1,20}(?:\x20[A-Z][a-z]{1,20})?")
GAZETTEER = r"(?i)@|\(at\)|\[at\]|\b(?:mr|mrs|ms|dr)\b|\.(?:com|org|net)$|^\+"
FOR = r"(?i)\b(?:call|phone|tel|mobile|fax|mail|e-mail|email|contact|card|visa|ssn|passport|born|name|patient|from ip)\b"
AGAINST = r"(?i)\b(?:version|isbn|issn|order|invoice|page|pages|figure|table|chapter|total|price|item|id)\b"
CONTEXT = 30
VOTES = ("v_pattern", "v_gazetteer", "v_for", "v_against")
FEATURES = ("f_digits", "f_form", "f_context")
LIKELY = 0.5


def sure_spans(text: Column) -> dict[str, Column]:
    """Spans of each strict kind; matches that fail their check are dropped."""
    def digits(s: Column) -> Column:
        return F.regexp_replace(s["value"], "[^0-9]", "")

    return {
        "email": matches(text, EMAIL),
        "ip": F.filter(matches(text, IP), lambda s: F.forall(
            F.split(s["value"], r"\."), lambda part: part.cast("double") <= 255)),
        "card": F.filter(matches(text, CARD), lambda s: F.length(digits(s)).between(13, 19)
                         & F.call_function("luhn_check", digits(s))),
        "phone": F.filter(matches(text, PHONE), lambda s: F.length(digits(s)).between(9, 15)),
    }


def _candidates(rows: DataFrame) -> DataFrame:
    """Votes and features of every strict and loose span, one row each."""
    spans = rows.select("row", F.explode(F.concat("sure", "loose")).alias("c")).distinct().select("row", "c.*")
    spans = uncovered(spans, F.col("kind") != "other")
    said = F.regexp_replace("value", "[^0-9]", "")
    speaks_for, speaks_against = F.regexp_like("before", F.lit(FOR)), F.regexp_like("before", F.lit(AGAINST))
    vote = {
        "v_pattern": F.when(F.col("kind") != "other", 1).when(F.length(said) > 12, -1).otherwise(0),
        "v_gazetteer": F.when(F.regexp_like("value", F.lit(GAZETTEER)), 1).otherwise(0),
        "v_for": F.when(speaks_for, 1).otherwise(0),
        "v_against": F.when(speaks_against, -1).otherwise(0),
    }
    feature = {
        "f_digits": F.least(F.length(said), F.lit(20)),
        "f_form": F.regexp_like("value", F.lit("[A-Za-z]")).cast("int") * 4
                  + F.regexp_like("value", F.lit("@|at")).cast("int") * 2 + F.regexp_like("value", F.lit(r"[+().]")).cast("int"),
        "f_context": speaks_for.cast("int") - speaks_against.cast("int"),
    }
    return spans.select("row", "start", "end", "kind", *(c.cast("int").alias(k) for k, c in (vote | feature).items()))


def labeler_reliability(patterns: list[tuple[tuple[int, ...], int]], steps: int = 50) -> tuple[float, list[float], dict]:
    """Expectation maximisation over (votes, count): share of true spans, reliability by labeler, probability by votes.

    A vote of 1 or -1 is right with the labeler's reliability; 0 abstains.
    """
    share, right = 0.5, [0.8] * len(VOTES)
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(steps):
        for votes, _count in patterns:
            yes, no = share, 1 - share
            for vote, r in zip(votes, right):
                if vote:
                    yes, no = yes * (r if vote > 0 else 1 - r), no * (1 - r if vote > 0 else r)
            chance[votes] = yes / (yes + no)
        total = sum(n for _, n in patterns)
        share = min(0.99, max(0.01, sum(n * chance[v] for v, n in patterns) / total))
        for i in range(len(right)):
            cast = [(n, chance[v] if v[i] > 0 else 1 - chance[v]) for v, n in patterns if v[i]]
            right[i] = min(0.99, max(0.51, (1 + sum(n * p for n, p in cast)) / (1.25 + sum(n for n, _ in cast))))
    return share, right, chance


def _classifier(spans: DataFrame) -> Column:
    """Probability of a span from its features, trained on the votes of all spans."""
    counts = spans.groupBy(*VOTES, *FEATURES).agg(F.count(F.lit(1)).alias("n"))
    # votes and features take a fixed number of values, whatever the corpus
    rows = [r.asDict() for r in counts.collect()]
    by_votes: dict[tuple[int, ...], int] = {}
    for r in rows:
        key = tuple(r[v] for v in VOTES)
        by_votes[key] = by_votes.get(key, 0) + r["n"]
    if not by_votes:
        return F.lit(0.0)
    share, _, chance = labeler_reliability(sorted(by_votes.items()))
    total = F.lit(math.log(share / (1 - share)))
    size = sum(by_votes.values())
    for feature in FEATURES:
        yes: dict[int, float] = {}
        no: dict[int, float] = {}
        for r in rows:
            p = chance[tuple(r[v] for v in VOTES)]
            yes[r[feature]] = yes.get(r[feature], 1.0) + r["n"] * p
            no[r[feature]] = no.get(r[feature], 1.0) + r["n"] * (1 - p)
        weight = {k: math.log(yes[k] / (size * share + 1) / (no[k] / (size * (1 - share) + 1))) for k in yes}
        total = total + reduce(lambda c, kv: c.when(F.col(feature) == kv[0], kv[1]), weight.items(),
                               F.when(F.lit(False), 0.0)).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, email, ip, card, phone, other) per row of ``docs(doc_id, text)``: arrays of (start, rank, end, kind).

    Null texts count as empty.  ``other`` holds the candidates that the
    classifier accepts and that no strict span overlaps.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    rows = rows.select("doc_id", "_text", *(c.alias(k) for k, c in sure_spans(F.col("_text")).items()),
                       matches(F.col("_text"), LOOSE).alias("_loose"))

    def shown(spans: Column, kind: str, chunked: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"], s["end"], F.lit(kind).alias("kind"), s["value"],
            piece(chunked, F.greatest(s["start"] - CONTEXT, F.lit(0)), s["start"]).alias("before")))

    shown_all = let(chunks(F.col("_text")), lambda c: F.struct(
        F.concat(*(shown(F.col(k), k, c) for k in SURE)).alias("sure"), shown(F.col("_loose"), "other", c).alias("loose")))
    rows = cut(rows.withColumn("_shown", shown_all)
                   .select(F.struct("doc_id", row_key(F.col("_text")).alias("key")).alias("row"),
                           *(labelled(F.col(k), k, i).alias(k) for i, k in enumerate(SURE)), "_shown.*"))
    spans = _candidates(rows)
    chosen = spans.where(F.col("kind") == "other").where(_classifier(spans) >= LIKELY)
    found = chosen.groupBy("row").agg(F.array_sort(F.collect_set(
        F.struct("start", F.lit(len(SURE)).alias("rank"), "end", "kind"))).alias("other"))
    return (rows.select("row", *SURE).join(found, "row", "left")
                .select("row.doc_id", *SURE, F.coalesce("other", F.array().cast(found.schema["other"].dataType)).alias("other")))


def personal_report(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data in every row of ``docs(doc_id, text)``, by kind and place."""
    rows = personal_spans(docs)
    sure = F.concat(*SURE)
    return rows.select("doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in SURE),
                       F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.concat(sure, "other")).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_report(read_table(spark, data_dir, "documents"))
