"""The corpus pipeline from raw documents to token ids, on odd rows and on no rows."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def _folder(spark, scratch, docs):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 200 and i % 10 == 9)) for i in [*range(200), *range(300, 400)]],
                          "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    items = [(1, "which river runs through the old town of northfield. answer the little cannon river"), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_all_stages_on_odd_rows(spark, scratch):
    rng = random.Random(13)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(500)]
    texts = [" ".join(rng.choices(vocabulary, k=60)) + (" awful fools shut up" if i % 10 == 9 else "") for i in range(200)]
    leaked = "Which river runs through the old town of Northfield. Answer the little Cannon River"
    # made-up secrets
    texts += [texts[0], leaked, "password: hunter2hunter2 " + texts[1][:200], None, "", "word " * 30_000]
    docs = [(i, t, None, "s", len(t or "")) for i, t in enumerate(texts)] + [(None, "a text without an id", "en", None, None)]
    docs += [(i, " ".join(rng.choices(vocabulary, k=i % 4)), "en", "s", 0) for i in range(300, 400)]
    rows = corpus_pipeline.run(spark, _folder(spark, scratch, docs)).collect()
    kept = {r.doc_id: r for r in rows}
    assert len(rows) == len(kept) and all(r.restored for r in rows)
    # the classifier has seen few texts here and may reject a civil one
    assert not any(i in kept for i in range(9, 200, 10)) and sum(i in kept for i in range(200) if i % 10 != 9) > 170
    assert 200 not in kept and 201 not in kept and {202, 205, None} <= kept.keys()
    assert len({203, 204, *range(300, 400, 4)} & kept.keys()) == 1  # all empty texts are alike


def test_no_documents(spark, scratch):
    assert corpus_pipeline.run(spark, _folder(spark, scratch, [])).count() == 0
