"""Fill-in-the-middle outputs against slices of the texts, and exact round trips."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from skyloom.llm import fill_in_middle

SCHEMA = "doc_id long, text string, n string, output string"


def _by_slices(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("batch_bytes", [40, 4_000_000])
def test_outputs_equal_slices_and_can_be_undone(spark, batch_bytes, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "BATCH_BYTES", batch_bytes)
    rng = random.Random(6)
    # made-up texts full of marks and parts of marks, at their ends too
    parts = ["<", "P>", "S>", "M>", "<P", ">", "a", "é", "梦", "\U0001F642", "\n", "\0", "word "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(1500)] + [None, "", "x", "é" * 50_000, "<P>"]
    rows = [(i, t, "n", "o") for i, t in enumerate(texts)] + [(None, "no id", "n", "o"), (3, texts[3], "n", "o")]
    filled = fill_in_middle.fill_in_middle(spark.createDataFrame(rows, SCHEMA))
    got = filled.withColumn("back", fill_in_middle.restored("output", "form")).collect()
    assert [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got] == [
        (i, *_by_slices(i, t)) for i, t, *_ in rows]
    assert [r.back for r in got] == [t or "" for _, t, *_ in rows]
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    filled = fill_in_middle.fill_in_middle(spark.createDataFrame([], SCHEMA))
    assert filled.select(F.sha2(fill_in_middle.restored("output", "form"), 256)).count() == 0
