"""Clusters vectors around centroids, in whole numbers, so that every run gives the same result.

The nearest centroid is found by the threshold algorithm. For each dimension the
centroids are sorted. From the vector's own value all these lists are walked
outward together, and each centroid met is compared exactly. Those not met yet
are at least as far off as the frontiers of all dimensions add up to, so the walk
stops when that sum exceeds the best distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.tables import kept, read_table

SCALE = 256
# Squared distances of 64 components below this bound fit into 64 bits.
LARGEST = 1 << 27
ROWS_PER_STEP = 4096
FAR = np.iinfo(np.int64).max


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first one if several are, and its squared distance."""
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    ends = np.full((1, centroids.shape[1]), FAR >> 32)
    lists = np.concatenate([-ends, lists, ends])  # the walk never passes these
    order = np.concatenate([order[:1], order, order[-1:]])
    dims = np.arange(centroids.shape[1])
    above = np.stack([np.searchsorted(lists[1:-1, d], vectors[:, d]) for d in dims], axis=1) + 1
    below = above - 1
    distance = np.full((len(vectors), len(centroids)), FAR)
    walking = np.arange(len(vectors))
    while len(walking):
        values, low, high = vectors[walking], below[walking], above[walking]
        gap_low, gap_high = values - lists[low, dims], lists[high, dims] - values
        down = gap_low <= gap_high
        met = np.zeros((len(walking), len(centroids)), bool)
        met[np.arange(len(walking))[:, None], order[np.where(down, low, high), dims]] = True
        row, centroid = np.nonzero(met & (distance[walking] == FAR))
        distance[walking[row], centroid] = ((values[row] - centroids[centroid]) ** 2).sum(axis=1)
        below[walking] -= down
        above[walking] += ~down
        known = distance[walking]
        frontier = (np.minimum(gap_low, gap_high) ** 2).sum(axis=1)
        walking = walking[(frontier <= known.min(axis=1)) & (known == FAR).any(axis=1)]
    return distance.argmin(axis=1), distance.min(axis=1)


def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows with their vectors as an array, a bounded number at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_PER_STEP):
            part = batch.slice(at, ROWS_PER_STEP)
            yield part, part["vector"].flatten().to_numpy().reshape(part.num_rows, -1)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of its vectors; one without vectors stays.

    Tasks add up their own vectors, so only sums are shuffled.
    """

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, values in steps(batches):
            cluster, _ = nearest_centroids(values, centroids)
            count += np.bincount(cluster, minlength=len(centroids))
            for c in np.unique(cluster):
                total[c] += values[cluster == c].sum(axis=0)
        cluster, place = np.indices(total.shape)
        columns = [cluster.ravel(), place.ravel(), total.ravel(), np.repeat(count, total.shape[1])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "place", "total", "n"])

    sums = vectors.mapInArrow(added, "cluster long, place long, total long, n long")
    result = centroids.copy()
    for r in sums.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        if r["n"]:
            result[r["cluster"], r["place"]] = r["total"] // r["n"]
    return result


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, seed: int = 2) -> DataFrame:
    """Cluster of each row of ``vectors`` (vec_id, embedding) after ``rounds`` of k-means.

    Components become ``floor(256 * x)``. The first centroids are the vectors with
    the smallest hashes of seed and id, fewer if there are fewer vectors. Per row:
    vec_id, cluster, squared distance to its centroid, the sum of distances in
    its cluster and in all, and a digest of the centroid. Equal distances go to the
    smaller number.

    Vectors take no part if they are null, of another length than ``size``, or
    hold a component that is null, not finite or not within 2**19. Repeated rows
    count one by one, null ids are kept, other columns are ignored, and without
    usable vectors the result is empty.
    """
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST // SCALE))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    rows = vectors.where((F.size("embedding") == size) & fits)
    rows = kept(rows.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector")), "clusters")

    digest = F.sha2(F.concat_ws(":", F.lit(seed), "vec_id"), 256)
    first = rows.orderBy(digest, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, size)
    for _ in range(rounds if first else 0):
        centroids = moved(rows, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in steps(batches):
            found = [pa.array(x, pa.int64()) for x in nearest_centroids(values, centroids)]
            yield pa.RecordBatch.from_arrays([part["vec_id"], *found], names=["vec_id", "cluster", "distance"])

    found = kept(rows.mapInArrow(assigned, "vec_id long, cluster long, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()]
    schema = "cluster long, cluster_inertia long, inertia long, centroid_sha256 string"
    # One row for each cluster.
    joined = found.join(F.broadcast(vectors.sparkSession.createDataFrame(summary, schema)), "cluster")
    return joined.select("vec_id", F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the table of embeddings."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
