"""Nearest neighbours by cosine from one-bit codes.

Every vector is turned by the same random rotation and keeps one bit per
dimension, its signs. Packed bits and one correction scalar estimate an inner
product without bias, and the scalar also bounds the likely error. Vectors
whose upper bound reaches the k-th best lower bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenure.llm.tables import kept, read_table

SEED = 5
ERROR_WIDTH = 3.0
ROWS_PER_BLOCK = 4096
QUERIES_PER_STEP = 128


def rotation(size: int) -> np.ndarray:
    turned, _ = np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))
    return turned


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and the inner product of each with its own code."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = units @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        if len(frame):
            codes, scales = encode(np.stack(frame["embedding"]).astype(np.float64))
            yield frame.assign(code=[c.tobytes() for c in codes], scale=scales)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, always in the same order of additions, so equal vectors tie exactly."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of one block for each query of another."""
    out = []
    if len(queries) and len(rows):
        ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(np.float64)
        size = vectors.shape[1]
        packed = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1)
        signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
        scales = rows["scale"].to_numpy()
        error = (ERROR_WIDTH * np.sqrt(np.maximum(1 - scales**2, 0)) / scales / np.sqrt(max(size - 1, 1)))[:, None]
        wanted, asked = queries["vec_id"].to_numpy(), np.stack(queries["embedding"]).astype(np.float64)
        turned = asked / np.linalg.norm(asked, axis=1, keepdims=True) @ rotation(size)
        for at in range(0, len(wanted), QUERIES_PER_STEP):
            part = slice(at, at + QUERIES_PER_STEP)
            guess = signs @ turned[part].T.astype(np.float32) / (np.sqrt(size) * scales)[:, None]
            itself = ids[:, None] == wanted[part][None, :]
            low = np.where(itself, -np.inf, guess - error)
            least = np.partition(low, -min(k, len(ids)), axis=0)[-min(k, len(ids))]
            row, query = np.nonzero((guess + error >= least) & ~itself)
            score = cosines(vectors[row], asked[part][query])
            best = np.lexsort((ids[row], -score, query))
            query = query[best]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            best, query = best[place < k], query[place < k]
            out.append(pd.DataFrame({"query_id": wanted[part][query], "vec_id": ids[row[best]], "score": score[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows of each query row.

    ``vectors`` has vec_id and embedding; other columns are ignored. Rows with a
    null id take no part, nor do vectors that are null, zero, of another length
    than most, or hold a null or non-finite component. A repeated row counts
    once. Ties go to the smaller id. Of equal vectors only the k + 1 smallest
    ids can be in a result, so only those are searched.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )
    usual = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = usual["size"] if usual else 0
    usable = kept(usable.where(F.size("embedding") == size).dropDuplicates(), "neighbours")
    queries = usable.where(is_query)

    equal = Window.partitionBy("embedding").orderBy("vec_id")
    rows = usable.withColumn("_place", F.row_number().over(equal)).where(f"_place <= {k + 1}").drop("_place")
    schema = f"vec_id long, embedding {dict(rows.dtypes)['embedding']}, code binary, scale double"
    rows = kept(rows.mapInPandas(encoded, schema), "neighbours")

    row_blocks = rows.count() // ROWS_PER_BLOCK + 1
    query_blocks = queries.count() // ROWS_PER_BLOCK + 1
    own = F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)).alias("row_block")
    asked = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).alias("query_block")
    rows = rows.select("*", own, F.explode(F.expr(f"sequence(0L, {query_blocks - 1}L)")).alias("query_block"))
    queries = queries.select("*", asked, F.explode(F.expr(f"sequence(0L, {row_blocks - 1}L)")).alias("row_block"))
    keys = ["row_block", "query_block"]
    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys))
    found = found.applyInPandas(lambda q, r: search_block(q, r, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors for every 50th id of the embeddings."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
