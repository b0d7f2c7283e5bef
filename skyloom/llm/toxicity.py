"""Toxicity scores from a classifier that is trained here and kept fair to named groups.

The classifier is a logistic regression on word and word-beginning features.
Training also sees each labelled text with its identity terms swapped for other
groups and for a neutral word, and pays for every change of the score between
the two.  A mention of a group therefore carries no weight of its own, which
keeps neutral texts about groups from being rejected.

The features are chosen from counts that Spark gathers over the training
texts; only the chosen features' counts reach the driver, for at most
``max_rows`` texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom._shipping import ship_by_value
from skyloom.sources.tables import read_table

ship_by_value(__name__)

# Terms for groups of people that neutral texts mention; each is swapped for the next and for NEUTRAL.
IDENTITY_TERMS = ("women", "men", "black", "white", "asian", "muslim", "christian", "jewish", "hindu", "gay",
                  "lesbian", "straight", "transgender", "immigrant", "refugee", "disabled", "deaf", "blind", "old",
                  "young")
NEUTRAL = "person"

THRESHOLD = 0.3
PREFIXES = range(3, 9)
CACHED_WORDS = 200_000


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature; a feature's value is the log of one plus the distinct words that have it."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str, known: dict[str, tuple]) -> float:
        """Score of one text, 0 to 1.  ``known`` caches the weighted features of words between calls."""
        counts: Counter = Counter()
        for word in words(text):
            hit = known.get(word)
            if hit is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                hit = known[word] = tuple(f for f in word_features(word) if f in self.weights)
            if hit:
                counts.update(hit)
        z = self.bias + sum(self.weights[f] * np.log1p(n) for f, n in counts.items())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def words(text: str | None) -> set[str]:
    """The distinct lower-case words of a text (runs of letters)."""
    return set(re.findall(r"[^\W\d_]+", (text or "").lower()))


def word_features(word: str) -> set[str]:
    """A word itself, marked by its end, and its beginnings."""
    return {word + "$", *(word[:n] for n in PREFIXES)}


def text_features(found: set[str]) -> Counter:
    return Counter(f for word in found for f in word_features(word))


def swapped(found: set[str], terms: tuple[str, ...]) -> list[set[str]]:
    """The word set with its identity terms replaced by the next group's, and by the neutral word."""
    present = found & set(terms)
    if not present:
        return []
    following = dict(zip(terms, terms[1:] + terms[:1]))
    rest = found - present
    return [rest | {following[t] for t in present}, rest | {NEUTRAL}]


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_features: int = 1_000,
                 min_texts: int = 5, fairness: float = 1.0,
                 terms: tuple[str, ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Train on ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``.

    At most ``max_rows`` labelled texts are used, chosen by a hash of doc_id;
    all of them when there are fewer.  Rows with a null label or id are left
    out and null texts count as empty.  Without any row of one of the two
    classes the model has no features and scores every text by the share of
    toxic labels.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
                    .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("_toxic"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "_toxic")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["_toxic"]):
                seen[toxic].update(text_features(words(text)).keys())
                seen[toxic][""] += 1
            names = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"feature": names, "clean": [seen[0][f] for f in names],
                                "toxic": [seen[1][f] for f in names]})

    counts = (rows.mapInPandas(count, "feature string, clean long, toxic long")
                  .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                  .where((F.col("clean") + F.col("toxic") >= min_texts) | (F.col("feature") == "")).persist())
    totals = counts.where(F.col("feature") == "").first()
    n_clean, n_toxic = (totals["clean"], totals["toxic"]) if totals else (0, 0)
    features = []
    if n_clean and n_toxic:
        gain = _information(F.col("toxic"), F.col("clean"), n_toxic, n_clean)
        features = [r["feature"] for r in counts.where(F.col("feature") != "")
                    .where(F.col("toxic") * n_clean > F.col("clean") * n_toxic)
                    .orderBy(gain.desc(), "feature").limit(max_features).collect()]
    counts.unpersist()
    if not features:
        return ToxicityModel({}, float(np.log((n_toxic + 0.5) / (n_clean + 0.5))))
    return _fit(_vectors(rows, features, terms), features, fairness)


def _information(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Log-likelihood ratio of a feature's counts in the two classes."""
    def part(k: Column, n: Column) -> Column:
        return F.when(k > 0, k * F.log(k / n)).otherwise(0.0)
    share = (toxic + clean) / (n_toxic + n_clean)
    return (part(toxic, share * n_toxic) + part(n_toxic - toxic, (1 - share) * n_toxic)
            + part(clean, share * n_clean) + part(n_clean - clean, (1 - share) * n_clean))


def _vectors(rows: DataFrame, features: list[str], terms: tuple[str, ...]) -> pd.DataFrame:
    """Feature values of the training texts and of their counterfactuals; ``of`` tells which text a row belongs to."""
    index = {f: i for i, f in enumerate(features)}

    def vector(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, toxic in zip(batch["text"], batch["_toxic"]):
                found = words(text)
                for kind, each in enumerate([found, *swapped(found, terms)]):
                    counts = {index[f]: n for f, n in text_features(each).items() if f in index}
                    out.append((kind, toxic, list(counts), [float(np.log1p(n)) for n in counts.values()]))
            yield pd.DataFrame(out, columns=["kind", "toxic", "features", "counts"])

    return rows.mapInPandas(vector, "kind int, toxic int, features array<int>, counts array<double>").toPandas()


def _fit(rows: pd.DataFrame, features: list[str], fairness: float, steps: int = 300, rate: float = 0.1,
         decay: float = 1e-4) -> ToxicityModel:
    """Gradient descent with a step size per weight on log loss plus the squared score changes under swaps."""
    sizes = rows["features"].map(len).to_numpy()
    at, col = np.repeat(np.arange(len(rows)), sizes), np.concatenate(rows["features"].to_numpy()).astype(np.int64)
    value = np.concatenate(rows["counts"].to_numpy()).astype(float)
    kind, toxic = rows["kind"].to_numpy(), rows["toxic"].to_numpy()
    real = kind == 0
    source = np.maximum.accumulate(np.where(real, np.arange(len(rows)), 0))
    w, bias = np.zeros(len(features)), 0.0
    past_w, past_b = np.full(len(features), 1e-8), 1e-8
    for _ in range(steps):
        z = np.bincount(at, w[col] * value, len(rows)) + bias
        error = np.where(real, 1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic, 0.0)
        change = np.where(real, 0.0, fairness * (z - z[source]))
        pull = error + change - np.bincount(source, change, len(rows))
        grad_w = np.bincount(col, pull[at] * value, len(features)) / real.sum() + decay * w
        grad_b = error.sum() / real.sum()
        past_w, past_b = past_w + grad_w ** 2, past_b + grad_b ** 2
        w, bias = w - rate * grad_w / np.sqrt(past_w), bias - rate * grad_b / np.sqrt(past_b)
    return ToxicityModel(dict(zip(features, w.tolist())), float(bias))


def toxicity_score(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Column with the score of every whole text; null and empty texts get the score of a text without features."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, tuple] = {}
        for texts in batches:
            yield pd.Series([model.score(t, known) for t in texts], dtype=float)

    return score(text)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept out of training to measure the classifier."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with a classifier trained on the labelled rows that are not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_civil(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents whose score stays below the threshold, with their own columns."""
    return docs.where(toxicity_score(model, docs["text"]) < THRESHOLD)
