"""Vector clusters against plain whole-number arithmetic on every pair."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

from skyloom.llm import centroid_clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def _by_all_distances(rows, k, rounds):
    """Serial clustering: (vec_id, cluster, distance) and the centroids."""
    points = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows]
    points.sort(key=lambda p: (hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p for _, p in points[:k]]

    def near(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        chosen = [near(p)[1] for _, p in points]
        for c in set(chosen):
            mine = [p for (_, p), own in zip(points, chosen) if own == c]
            centroids[c] = [sum(x) // len(mine) for x in zip(*mine)]
    return [(i, near(p)[1], near(p)[0]) for i, p in points], centroids


def test_clusters_equal_all_distances(spark):
    rng = random.Random(5)
    # few distinct places, so that ties, equal centroids and empty clusters occur
    rows = [(i, [rng.randrange(-3, 4) / rng.choice((1, 64)) for _ in range(64)] if i % 3 else [i % 2 / 8] * 64, "x")
            for i in range(300)]
    rows += [(i, rows[0][1], "x") for i in range(300, 420)] + [rows[1]] * 3
    odd = [(900, None, "x"), (901, [1.0] * 63, "x"), (902, [1.0] * 63 + [None], "x"), (903, [1.0] * 63 + [math.nan], "x"),
           (904, [1.0] * 63 + [-math.inf], "x"), (905, [], "x")]
    got = centroid_clusters.cluster_report(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()
    want, centroids = _by_all_distances(rows, 16, 3)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == sorted(want)
    spread = Counter()
    for _, c, distance in want:
        spread[c] += distance
    for r in got:
        named = ",".join(map(str, centroids[r.cluster])).encode()
        assert (r.cluster_inertia, r.inertia) == (spread[r.cluster], sum(spread.values()))
        assert r.centroid_sha256 == hashlib.sha256(named).hexdigest()


def test_few_no_and_huge_vectors(spark):
    rows = [(1, [1e300] * 64, "x"), (2, [-1e300] * 64, "x"), (None, [0.0] * 64, "x")]
    got = centroid_clusters.cluster_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 3 and {r.distance for r in got} == {0} and len({r.cluster for r in got}) == 3
    assert centroid_clusters.cluster_report(spark.createDataFrame([], SCHEMA)).count() == 0
