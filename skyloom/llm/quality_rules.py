"""Quality rules: fixed limits, then an ordered list of readable rules learnt from labelled documents.

Every text is described by a few counts: its words, symbols, repeated lines and
so on.  A rule is a conjunction of at most ``MAX_CONDITIONS`` thresholds on shares
of these counts, such as ``symbol_share > 0.12 and words <= 300``.

Rules are learnt by sequential covering.  A rule grows by the condition with the
highest information gain until it covers no good text, then loses its last
conditions as long as it does better on texts set aside.  The texts that it covers
are taken out and the next rule is sought among the rest.  The finished list is one
Spark conditional expression: the first rule that holds rejects a text.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skyloom._shipping import ship_by_value
from skyloom.llm.toxicity import held_out
from skyloom.sources.tables import read_table

ship_by_value(__name__)

LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
SPACES = " \t\n\v\f\r"
COUNTS = {"n_symbols": b"#*$%&|<>", "n_marks": b"!?.,;:", "n_digits": b"0123456789",
          "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
STATISTICS = ("n_words", "word_chars", "n_lines", "n_dup_lines", "n_repeat_words", *COUNTS)
MAX_CONDITIONS = 4
LEAST_PRECISION = 0.9
LEAST_COVERED = 5


def repeated_words(words: list[bytes]) -> int:
    """Number of words that lie in a window of three words found twice or more."""
    if len(words) < 4:
        return 0
    first_place: dict[bytes, int] = {}
    ids = np.fromiter(map(first_place.setdefault, words, count()), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(ids) + ids[1:], return_inverse=True)
    _, windows, times = np.unique(pairs[:-1] * len(ids) + ids[2:], return_inverse=True, return_counts=True)
    found = np.zeros(len(ids), bool)
    again = times[windows] > 1
    for shift in range(3):
        found[shift:len(ids) - 2 + shift] |= again
    return int(found.sum())


def describe(text: str | None) -> tuple[int, ...]:
    """The ``STATISTICS`` of a whole text; words are divided by ASCII white space."""
    text = text or ""
    data = text.encode()
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, SPACES)), len(lines), len(lines) - len(set(lines)),
            repeated_words(words), *(len(data) - len(data.translate(None, chars)) for chars in COUNTS.values()))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def text_statistics(text: pa.Array) -> pa.Array:
    """struct of the ``STATISTICS`` of every text; null texts count as empty."""
    rows = np.array([describe(t.as_py()) for t in text], np.int64).reshape(-1, len(STATISTICS))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], names=list(STATISTICS))


def features(s: Column) -> dict[str, Column]:
    """What rules may test, from a struct of statistics; shares of nothing are 0."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(s[part].cast("double"), s[whole]), F.lit(0.0))

    return {"words": s["n_words"].cast("double"), "word_length": share("word_chars", "n_words"),
            "symbol_share": share("n_symbols", "word_chars"), "mark_share": share("n_marks", "word_chars"),
            "digit_share": share("n_digits", "word_chars"), "capital_share": share("n_capitals", "word_chars"),
            "dup_line_share": share("n_dup_lines", "n_lines"), "repeat_share": share("n_repeat_words", "n_words")}


@dataclass(frozen=True)
class Rule:
    """A conjunction of (feature, above, threshold): the feature is above the threshold, or at most as large."""

    conditions: tuple[tuple[str, bool, float], ...]

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        held = np.ones(len(rows), bool)
        for name, above, threshold in self.conditions:
            held &= (rows[name].to_numpy() > threshold) == above
        return held

    def holds(self, of: dict[str, Column]) -> Column:
        held = F.lit(True)
        for name, above, threshold in self.conditions:
            held = held & (of[name] > threshold if above else of[name] <= threshold)
        return held

    def __str__(self) -> str:
        return " and ".join(f"{name} {'>' if above else '<='} {threshold:.6g}" for name, above, threshold in self.conditions)


def _best_condition(rows: pd.DataFrame, bad: np.ndarray, names: Iterable[str]) -> tuple[float, tuple[str, bool, float] | None]:
    """The threshold test that gains most information about bad texts, with its gain."""
    n_bad, best = int(bad.sum()), (1e-9, None)
    before = np.log2(n_bad / len(bad))
    for name in names:
        values = rows[name].to_numpy()
        order = np.argsort(values, kind="stable")
        ordered = values[order]
        ends = np.flatnonzero(ordered[1:] > ordered[:-1])
        below_bad, below = np.cumsum(bad[order])[ends], ends + 1
        for above, p, n in ((False, below_bad, below), (True, n_bad - below_bad, len(bad) - below)):
            gain = p * (np.log2(np.maximum(p, 1e-9) / n) - before)
            if len(gain) and gain.max() > best[0]:
                at = ends[int(gain.argmax())]
                best = float(gain.max()), (name, above, float((ordered[at] + ordered[at + 1]) / 2))
    return best


def _grown(rows: pd.DataFrame, bad: np.ndarray, names: list[str]) -> Rule:
    rule = Rule(())
    while len(rule.conditions) < MAX_CONDITIONS and bad.any() and not bad.all():
        _, condition = _best_condition(rows, bad, names)
        if condition is None:
            break
        rule = Rule((*rule.conditions, condition))
        held = Rule((condition,)).covers(rows)
        rows, bad = rows[held], bad[held]
    return rule


def _worth(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> float:
    """Balance of bad and good texts that a rule covers, drawn to 0 where it covers few."""
    held = rule.covers(rows)
    return float((2 * bad[held].sum() - held.sum()) / (held.sum() + 1))


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, aside: np.ndarray) -> list[Rule]:
    """Ordered rules that cover bad texts; ``aside`` marks the rows that only prune.

    A rule must cover ``LEAST_COVERED`` bad texts and be right for
    ``LEAST_PRECISION`` of all texts that it covers.
    """
    names, rules = [c for c in rows.columns], []
    while bad[~aside].any():
        grown = _grown(rows[~aside], bad[~aside], names)
        shorter = [Rule(grown.conditions[:i]) for i in range(1, len(grown.conditions) + 1)]
        if not shorter:
            break
        rule = max(shorter, key=lambda r: _worth(r, rows[aside], bad[aside]))
        held = rule.covers(rows)
        if bad[held].sum() < LEAST_COVERED or bad[held].mean() < LEAST_PRECISION:
            rule = grown
            held = rule.covers(rows)
            if bad[held].sum() < LEAST_COVERED or bad[held].mean() < LEAST_PRECISION:
                break
        rules.append(rule)
        rows, bad, aside = rows[~held], bad[~held], aside[~held]
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> list[Rule]:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, quality)``, where quality 0 marks bad texts.

    At most ``max_rows`` labelled ids are used, chosen by a hash; all of them
    when there are fewer.  Rows with a null id or label are left out; of
    contradicting labels the lower counts, and of several texts under one id the
    one with the smallest statistics.  Without bad texts there are no rules.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
                    .groupBy("doc_id").agg(F.min(F.col("quality").cast("int")).alias("_quality"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    described = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                     .select("doc_id", "_quality", text_statistics("text").alias("s"))
                     .groupBy("doc_id").agg(F.min(F.struct("_quality", "s")).alias("r")))
    rows = (described.orderBy("doc_id")
                     .select(F.col("r._quality").alias("_quality"), (F.crc32(F.col("doc_id").cast("string")) % 3 == 0).alias("_aside"),
                             *(c.alias(name) for name, c in features(F.col("r.s")).items())).toPandas())
    return learn_rules(rows.drop(columns=["_quality", "_aside"]), (rows["_quality"] == 0).to_numpy(bool),
                       rows["_aside"].to_numpy(bool))


def first_rule(rules: list[Rule], s: Column) -> Column:
    """Number (from 1) of the first rule that holds for a struct of statistics; null where none does."""
    of, decided = features(s), F.when(F.lit(False), F.lit(0))
    for i, rule in enumerate(rules, 1):
        decided = decided.when(rule.holds(of), F.lit(i))
    return decided


def quality_report(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Counts and verdict for every row of ``docs(doc_id, text)``; null texts count as empty.

    ``base_failed`` marks texts that are too short or repeat themselves too much;
    ``rule`` is the learnt rule that rejects the text.
    """
    rows = docs.select("doc_id", text_statistics("text").alias("s"))
    rows = rows.select("doc_id", "s", first_rule(rules, F.col("s")).alias("rule"))
    failed = ((F.col("s.n_words") < LEAST_WORDS)
              | (100 * F.col("s.n_repeat_words") > MOST_REPEATED_PERCENT * F.col("s.n_words")))
    return rows.select("doc_id", "s.n_words", "s.word_chars", "s.n_symbols", "s.n_dup_lines", "s.n_repeat_words",
                       failed.alias("base_failed"), (~failed & F.col("rule").isNull()).alias("kept"), "rule")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by rules learnt from the labelled ones that are not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return quality_report(docs, fit_rules(docs, labels.where(~held_out(F.col("doc_id")))))
