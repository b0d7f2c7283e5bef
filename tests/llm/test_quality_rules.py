"""Quality statistics against plain counting, and learnt rules on held-out labels."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from skyloom.llm import quality_rules
from skyloom.llm.toxicity import held_out


def _counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(7)
    parts = ["a", "b", "c", " ", " ", "\n", "\n", "\t", "\x0b", "\x1c", "\xa0", " ", "é", "#", "<|>", "."]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(500)] + [None, "", " \n ", "a a a a", "word " * 300]
    docs = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)], "doc_id long, text string, rule string, s int")
    got = quality_rules.quality_report(docs, []).collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got] == [
        _counted(t) for t in texts]
    assert all(r.base_failed == (r.n_words < 50 or r.n_repeat_words * 2 > r.n_words) == (not r.kept) for r in got)


def test_rules_on_held_out_labels(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    rules = quality_rules.fit_rules(docs, labels.where(~held_out(F.col("doc_id"))))
    rows = (quality_rules.quality_report(docs, rules).join(labels, "doc_id").where(held_out(F.col("doc_id")))
                         .where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect())
    kept = {r.quality: r.kept for r in rows}
    assert rules and kept[1] > 0.95 and kept[0] < 0.3


def test_rules_are_found_in_order_and_hold_in_spark(spark):
    rng = np.random.default_rng(8)
    rows = pd.DataFrame(rng.random((3000, 3)), columns=["a", "b", "c"])
    bad = ((rows.a > 0.8) & (rows.b <= 0.5) | (rows.c > 0.9)).to_numpy()
    rules = quality_rules.learn_rules(rows, bad, np.arange(len(rows)) % 3 == 0)
    covered = np.any([r.covers(rows) for r in rules], axis=0)
    assert 2 <= len(rules) <= 6 and (covered == bad).mean() > 0.98
    of = {c: F.col(c) for c in rows.columns}
    held = spark.createDataFrame(rows).select(*(r.holds(of).alias(f"r{i}") for i, r in enumerate(rules))).toPandas()
    assert all((held[f"r{i}"].to_numpy() == r.covers(rows)).all() for i, r in enumerate(rules))
    noise = rng.random(3000) < 0.1
    assert quality_rules.learn_rules(rows, noise, np.arange(len(rows)) % 3 == 0) == []


def test_labels_without_bad_texts_or_at_all(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, None), (None, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    assert quality_rules.fit_rules(docs, labels) == quality_rules.fit_rules(docs, labels.limit(0)) == []
    assert quality_rules.quality_report(docs.limit(0), []).count() == 0
