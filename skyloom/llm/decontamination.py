"""Benchmark decontamination: find test items that occur in training documents.

The test items form a BM25 inverted index.  Every document is cut into
overlapping passages, each long enough to hold any item, and every passage is a
query.  Scores are shares of an item's own score, so one threshold fits short
and long items.

Retrieval works like block-max WAND, for all passages of a batch at once: items
stand in blocks, every word's list keeps its highest weight in each block, and
the lists of words that most items share are not read but counted at their
upper bound.  Blocks whose bound stays below the threshold are skipped; the
items of the others are scored exactly.  No item above the threshold is lost.
A retrieved item counts as leaked when the passage also has its question and
its answer.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from skyloom._shipping import ship_by_value
from skyloom.operators.frontier import cut
from skyloom.sources.tables import read_table

ship_by_value(__name__)

RETRIEVE = 0.6
OVERLAP = 0.8
SHINGLE_WORDS = 5
BLOCK_ITEMS = 8
COMMON_SHARE = 0.05
ITEMS_PER_INDEX = 20_000
BATCH_WORDS = 500_000
K1, B = 1.2, 0.75
MATCH = "array<struct<item_id: bigint, score: double, question: double, answer: double>>"


def words(text: str | None) -> list[str]:
    return re.findall(r"\w+", (text or "").lower())


def parts(text: str) -> tuple[list[str], list[str]]:
    """Words of an item's question and answer: its last sentence answers the ones before."""
    sentences = [w for w in map(words, re.split(r"(?<=[.?!])\s+", text)) if w]
    if len(sentences) < 2:
        return words(text), []
    return [w for s in sentences[:-1] for w in s], sentences[-1]


def shared_shingles(item: list[str], passage: list[str]) -> float:
    """Share of the item's five-word runs that the passage has; shorter items count as one run."""
    size = min(SHINGLE_WORDS, len(item))
    if not size:
        return 1.0
    runs = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)}
    return len(runs & {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)}) / len(runs)


class ItemIndex:
    """Inverted index of test items with the highest weight of every word in each block of items."""

    def __init__(self, items: list[tuple[int, str]], word_items: dict[str, int], n_items: int, mean_words: float):
        self.items = [(item_id, *parts(text)) for item_id, text in items]
        self.weights: list[dict[str, float]] = []
        for _, text in items:
            found = Counter(words(text))
            length = K1 * (1 - B + B * sum(found.values()) / mean_words)
            score = {w: math.log(1 + (n_items - word_items[w] + 0.5) / (word_items[w] + 0.5)) * n * (K1 + 1)
                     / (n + length) for w, n in found.items()}
            total = sum(score.values())
            self.weights.append({w: s / total for w, s in score.items()})
        self.half = max(len(q) + len(a) for _, q, a in self.items)
        self.blocks = -(-len(items) // BLOCK_ITEMS)
        self.rest = np.zeros(self.blocks)
        lists: dict[str, dict[int, float]] = defaultdict(dict)
        for number, weights in enumerate(self.weights):
            block, skipped = number // BLOCK_ITEMS, 0.0
            for word, weight in sorted(weights.items(), key=lambda x: (-word_items[x[0]], x[0])):
                if word_items[word] > COMMON_SHARE * n_items and skipped + weight < RETRIEVE / 2:
                    skipped += weight
                else:
                    lists[word][block] = max(weight, lists[word].get(block, 0.0))
            self.rest[block] = max(self.rest[block], skipped)
        self.terms = {word: i for i, word in enumerate(lists)}
        self.ends = np.cumsum([len(x) for x in lists.values()])
        self.starts = self.ends - [len(x) for x in lists.values()]
        self.block = np.array([b for x in lists.values() for b in x], np.int64)
        self.highest = np.array([w for x in lists.values() for w in x.values()])

    def search(self, texts: list[str | None]) -> list[list[dict]]:
        """The leaked items of each text."""
        out: list[list[dict]] = []
        batch, size = [], 0
        for text in texts:
            batch.append(words(text))
            size += len(batch[-1])
            if size > BATCH_WORDS:
                out += self._search(batch)
                batch, size = [], 0
        return out + self._search(batch)

    def _search(self, docs: list[list[str]]) -> list[list[dict]]:
        """Passage k of a document covers its half-passages k - 1 and k."""
        out: list[dict] = [{} for _ in docs]
        first = np.cumsum([0] + [len(d) // self.half + 2 for d in docs])
        terms = np.concatenate([np.fromiter(map(self.terms.get, d, repeat(-1)), np.int64, len(d)) for d in docs]
                               or [np.zeros(0, np.int64)])
        half = np.concatenate([first[i] + np.arange(len(d)) // self.half for i, d in enumerate(docs)]
                              or [np.zeros(0, np.int64)])
        half, terms = half[terms >= 0], terms[terms >= 0]
        asked = np.unique(np.concatenate([half, half + 1]) * len(self.terms) + np.tile(terms, 2))
        passage, terms = np.divmod(asked, max(1, len(self.terms)))
        count = self.ends[terms] - self.starts[terms]
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(self.starts[terms], count)
        reached = np.repeat(passage, count) * self.blocks + self.block[place]
        order = np.argsort(reached, kind="stable")
        reached, bound = reached[order], self.highest[place][order]
        if not len(reached):
            return [[] for _ in docs]
        begin = np.flatnonzero(np.append(True, reached[1:] != reached[:-1]))
        able = np.add.reduceat(bound, begin) + self.rest[reached[begin] % self.blocks] >= RETRIEVE - 1e-9
        for passage, block in zip(*np.divmod(reached[begin][able], self.blocks)):
            doc = int(np.searchsorted(first, passage, "right")) - 1
            at = int(passage - first[doc]) * self.half
            self._score(docs[doc][max(0, at - self.half):at + self.half], int(block), out[doc])
        return [list(found.values()) for found in out]

    def _score(self, passage: list[str], block: int, found: dict[int, dict]) -> None:
        present = set(passage)
        for number in range(block * BLOCK_ITEMS, min(len(self.items), (block + 1) * BLOCK_ITEMS)):
            score = sum(weight for word, weight in self.weights[number].items() if word in present)
            if score < RETRIEVE or score <= found.get(number, {"score": 0.0})["score"]:
                continue
            item_id, question, answer = self.items[number]
            asks = shared_shingles(question, passage)
            answers = sum(w in present for w in answer) / len(answer) if answer else 1.0
            if asks >= OVERLAP and answers >= OVERLAP:
                found[number] = {"item_id": item_id, "score": score, "question": asks, "answer": answers}


@F.arrow_udf(ArrayType(StringType()))
def split_words(texts: pa.Array) -> pa.Array:
    return pa.array([words(text) for text in texts.to_pylist()], pa.list_(pa.string()))


def item_indexes(benchmark: DataFrame, items_per_index: int = ITEMS_PER_INDEX) -> Iterator[ItemIndex]:
    """Indexes over ``benchmark(item_id, text)``, each of about ``items_per_index`` items, one after the other.

    Word statistics cover the whole benchmark and stay in Spark; only the items
    of one index and the counts of their words are gathered at a time.  Items
    without words or without an id are left out; repeated rows count once.
    """
    items = cut(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null")
                         .distinct().withColumn("words", split_words("text")).where(F.size("words") > 0))
    totals = items.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("words")).alias("mean")).first()
    n_indexes = -(-totals["n"] // items_per_index)
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, n_indexes))))
    listed = items.select("part", F.explode(F.array_distinct("words")).alias("word"))
    word_items = cut(listed.groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    for part in range(n_indexes):
        own = items.where(F.col("part") == part).orderBy("item_id", "text").select("item_id", "text").collect()
        counts = word_items.join(listed.where(F.col("part") == part), "word", "left_semi").collect()
        if own:
            yield ItemIndex([tuple(r) for r in own], dict(map(tuple, counts)), totals["n"], totals["mean"])


def leaked_items(index: ItemIndex, text: str | Column = "text") -> Column:
    """Column with the items of ``index`` that each whole text holds, with their scores (null and empty texts: none)."""
    @F.arrow_udf(MATCH)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question", pa.float64()),
                                   ("answer", pa.float64())]))
        for texts in batches:
            yield pa.array(index.search(texts.to_pylist()), kind)

    return search(text)


def leaks(docs: DataFrame, benchmark: DataFrame, items_per_index: int = ITEMS_PER_INDEX) -> DataFrame:
    """(doc_id, item_id, score, question, answer) for every test item found in a document of ``docs(doc_id, text)``.

    What one index finds is stored before the next one is built.
    """
    found = docs.select("doc_id", F.explode(F.array().cast(MATCH)).alias("found"))
    for index in item_indexes(benchmark, items_per_index):
        found = found.unionByName(cut(docs.select("doc_id", F.explode(leaked_items(index, docs["text"])).alias("found"))))
    return found.select("doc_id", "found.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in the documents."""
    return leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def keep_unleaked(docs: DataFrame, benchmark: DataFrame, items_per_index: int = ITEMS_PER_INDEX) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns.

    What one index leaves is stored before the next one searches it.
    """
    for number, index in enumerate(item_indexes(benchmark, items_per_index)):
        docs = cut(docs) if number else docs
        docs = docs.where(F.size(leaked_items(index, docs["text"])) == 0)
    return docs
