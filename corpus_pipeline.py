"""Prepare a text corpus for training: reject, deduplicate, decontaminate, mask and encode its documents.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps;
the last one returns their token ids.  ``run`` writes every stage as Parquet to
the shared folder and reads it again, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm import decontamination, secret_scan, sentencepiece, simhash, toxicity
from skyloom.operators.frontier import ensure_checkpoint_dir
from skyloom.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on their labelled part finds toxic."""
    labels = read_table(spark, data_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.keep_civil(docs, toxicity.fit_toxicity(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.keep_unleaked(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secret_scan.mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return sentencepiece.encode_documents(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
