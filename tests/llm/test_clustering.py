"""Clusters against plain k-means in Python's whole numbers."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from tenure.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector int"


def plain(rows: list[tuple[int | None, list[float]]], clusters: int, rounds: int) -> list[tuple]:
    data = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    first = sorted(data, key=lambda r: (hashlib.sha256((f"2:{r[0]}" if r[0] is not None else "2").encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:clusters]]
    for step in range(rounds + 1):
        found = [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in data]
        if step < rounds:
            for k in range(len(centroids)):
                own = [v for (_, v), (_, c) in zip(data, found) if c == k]
                if own:
                    centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    of = Counter()
    for d, k in found:
        of[k] += d
    return [(i, k, d, of[k], sum(of.values()), digest[k]) for (i, _), (d, k) in zip(data, found)]


@pytest.mark.parametrize("clusters", [7, 500])
def test_clusters_match_plain_k_means(spark, clusters):
    rng = random.Random(6)
    vectors = [[float(np.float32(rng.choice([rng.gauss(0, 1), 0.25, 0.0]))) for _ in range(4)] for _ in range(200)]
    good = [(i, v) for i, v in enumerate(vectors)] + [(0, vectors[0]), (300, vectors[1]), (301, vectors[1]), (None, vectors[2]), (302, [0.0] * 4)]
    bad = [None, [], [1.0] * 3, [1.0] * 5, [1.0, None, 1.0, 1.0], [float("nan")] * 4, [float("-inf")] * 4, [1e30] * 4]
    rows = [(i, v, "x", 1) for i, v in good] + [(400 + i, v, "x", 1) for i, v in enumerate(bad)]
    found = clustering.cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters, 3, 4)
    assert Counter(map(tuple, found.collect())) == Counter(plain(good, clusters, 3))


def test_no_usable_vectors(spark):
    assert clustering.cluster_vectors(spark.createDataFrame([(1, None, "", 1)], SCHEMA)).count() == 0


def test_nearest_centroid_is_exact():
    rng = np.random.default_rng(1)
    for clusters, size in ((1, 1), (3, 1), (40, 2), (40, 64)):
        centroids, vectors = rng.integers(-20, 20, (clusters, size)), rng.integers(-30, 30, (500, size))
        every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        found, distance = clustering.nearest_centroids(vectors, centroids)
        assert (found == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
