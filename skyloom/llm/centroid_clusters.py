"""Clusters of vectors around centroids, assigned by tournaments of bisecting planes.

All arithmetic is on whole numbers: a component x counts as floor(64 * x), so
results are exact and do not depend on how the rows are dealt.

For every pair of centroids the plane halfway between them is worked out once:
its normal and its threshold.  A vector stands on the side of the centroid that
is nearer.  Starting with centroid 0, the nearest one so far meets the next; after
one test for each further centroid only the nearest is left, and its distance
alone is computed.  On the plane itself the smaller number wins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom._shipping import ship_by_value
from skyloom.operators.frontier import cut
from skyloom.sources.tables import read_table

ship_by_value(__name__)

CLUSTERS, ROUNDS, DIMENSIONS, SCALE = 16, 3, 64, 64
LARGEST_COMPONENT = 1 << 26  # keeps squared distances within 64 bits
LARGEST_LONG = (1 << 63) - 1


def usable(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """(vec_id, embedding) of the vectors with ``dimensions`` components, all of them finite numbers."""
    def finite(x):
        return x.isNotNull() & (F.abs(x) < float("inf"))  # NaN sorts above infinity

    return vectors.select("vec_id", "embedding").where(
        (F.size("embedding") == dimensions) & F.forall("embedding", finite))


def whole_numbers(embeddings: pa.Array) -> np.ndarray:
    """The scaled components, one row for each vector; beyond ``LARGEST_COMPONENT`` they stay at that limit."""
    flat = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    limited = np.clip(np.floor(flat * SCALE), -LARGEST_COMPONENT, LARGEST_COMPONENT)
    return limited.astype(np.int64).reshape(len(embeddings), len(flat) // max(1, len(embeddings)))


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normal and threshold of the plane between every two centroids [i, j]; j is nearer where normal * x > threshold."""
    sizes = (centroids ** 2).sum(axis=1)
    return 2 * (centroids[None, :] - centroids[:, None]), sizes[None, :] - sizes[:, None]


def nearest(points: np.ndarray, planes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Number of the nearest centroid of every point; of equally near ones, the smallest."""
    normals, thresholds = planes
    best = np.zeros(len(points), np.int64)
    for rival in range(1, len(normals)):
        side = np.einsum("nd,nd->n", points, normals[best, rival])
        best[side > thresholds[best, rival]] = rival
    return best


def first_centroids(vectors: DataFrame, clusters: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order."""
    drawn = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(drawn, "embedding").limit(clusters).select("embedding").collect()
    return whole_numbers(pa.array([r["embedding"] for r in rows], pa.list_(pa.float64())))


def fit_centroids(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> np.ndarray:
    """Centroids of ``usable`` vectors after some rounds, one row each; with fewer vectors, as many as there are.

    A round moves every centroid to the floor of its vectors' mean; one without
    vectors stays.  Each task adds up its vectors, so a round shuffles one row
    for each task and centroid, and the driver receives one for each centroid.
    """
    centroids = first_centroids(vectors, clusters)
    for _ in range(rounds if len(centroids) else 0):
        planes = bisectors(centroids)

        def add_up(batches: Iterator[pa.RecordBatch], planes=planes) -> Iterator[pa.RecordBatch]:
            k, width = planes[0].shape[1:]
            counts, sums = np.zeros(k, np.int64), np.zeros((k, width), np.int64)
            for batch in batches:
                points = whole_numbers(batch["embedding"])
                chosen = nearest(points, planes)
                counts += np.bincount(chosen, minlength=k)
                for c in np.unique(chosen):
                    sums[c] += points[chosen == c].sum(axis=0)
            yield pa.RecordBatch.from_pydict({"cluster": np.arange(k), "n": counts, "sums": list(sums)})

        totals = (vectors.select("embedding").mapInArrow(add_up, "cluster long, n long, sums array<long>")
                         .groupBy("cluster")
                         .agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(centroids.shape[1])))
                              .alias("sums")))
        centroids = centroids.copy()
        for row in totals.where("n > 0").collect():
            centroids[row["cluster"]] = [total // row["n"] for total in row["sums"]]
    return centroids


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) of ``usable`` vectors: the nearest centroid and the squared distance to it."""
    planes = bisectors(centroids)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = whole_numbers(batch["embedding"])
            chosen = nearest(points, planes)
            distance = ((points - centroids[chosen]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(chosen, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(choose, f"vec_id {kind}, cluster int, distance long")


def cluster_report(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Cluster of every usable row of ``vectors(vec_id, embedding)``, with the spread of its cluster and of all.

    Rows with a null, short, long or non-finite vector are left out; repeated
    rows are clustered as often as they occur.  Sums beyond the largest long
    are given as that.
    """
    rows = usable(vectors)
    centroids = fit_centroids(rows, clusters, rounds)
    assigned = cut(assign(rows, centroids))
    spread = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    inertia = min(sum(spread.values()), LARGEST_LONG)
    about = [(c, min(total, LARGEST_LONG), inertia,
              hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c, total in sorted(spread.items())]
    named = vectors.sparkSession.createDataFrame(
        about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(named), "cluster")
                    .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of all embeddings."""
    return cluster_report(read_table(spark, data_dir, "embeddings"))
