"""Groups documents whose sets of word shingles overlap almost fully.

An exact similarity join in four steps:

1. Documents with equal sets become one node.
2. Two sets can only be similar if they share one of the first few shingles in
   a fixed order (rare ones first). Each such shingle and band of set sizes
   makes a tile; sets alone in their tile are done.
3. In each tile one central set is compared with all others. That joins most
   groups of near copies at a cost linear in their size.
4. Tiles that still hold several groups are cut into blocks of bounded size.
   Hashed bitmaps bound the overlap of every pair from above; pairs of
   different groups that may be similar go to the exact comparison.

No list of pairs within a group is ever made, and no candidate is dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.components import components
from tenure.llm.shingles import mixed, shingle_sets
from tenure.llm.tables import discard, kept, last_change, pack, portions, read_table, unpacked, utf8

SKETCH_BITS = 18
SKETCH_PARTS = 16
LEAST_BITS = 1024
BLOCK_ROWS = 2048


def count_shingles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """How often each hash bucket occurs in this partition, in a few long arrays."""
    counts = np.zeros(1 << SKETCH_BITS, np.int64)
    for batch in portions(batches):
        for found in shingle_sets(utf8(batch["text"]), width):
            np.add.at(counts, (found >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), 1)
    parts = [x.tobytes() for x in np.split(counts, SKETCH_PARTS)]
    yield pa.RecordBatch.from_pydict({"part": pa.array(range(SKETCH_PARTS), pa.int32()), "counts": pa.array(parts)})


def add_counts(rows: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros((1 << SKETCH_BITS) // SKETCH_PARTS, np.int64)
    for x in rows["counts"]:
        total += np.frombuffer(x, np.int64)
    return pd.DataFrame({"part": rows["part"][:1], "counts": [total.tobytes()]})


def frequency_levels(docs: DataFrame, width: int) -> np.ndarray:
    """For each hash bucket, by how many powers of two it is above the mean.

    Counted over all documents in an array of fixed size (256 kB), so it can be
    sent to every task however large the corpus is.
    """
    counted = docs.select("text").mapInArrow(partial(count_shingles, width=width), "part int, counts binary")
    rows = counted.groupBy("part").applyInPandas(add_counts, "part int, counts binary").orderBy("part").collect()
    if not rows:
        return np.zeros(1 << SKETCH_BITS, np.uint8)
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in rows])
    return np.log2(np.maximum(counts / max(counts.mean(), 1), 1)).astype(np.uint8)


def prefix_length(size: int, percent: int) -> int:
    """So many shingles in a common order have one in common if the sets are similar."""
    return size - -(-percent * size // 100) + 1


def describe_sets(
    batches: Iterator[pa.RecordBatch], width: int, percent: int, levels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Size, identity, first shingles and bitmap of each document's set."""
    for batch in portions(batches):
        sizes, nodes, prefixes, bits = [], [], [], []
        for found in shingle_sets(utf8(batch["text"]), width):
            sizes.append(len(found))
            nodes.append(int(set_key(found)))
            bits.append(bitmap(found, percent))
            if len(found):
                order = np.argsort(levels[(found >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)], kind="stable")
                found = found[order[: prefix_length(len(found), percent)]]
            prefixes.append(found.view(np.int64))
        columns = [
            batch["doc_id"],
            batch["doc"],
            pa.array(sizes, pa.int64()),
            pa.array(nodes, pa.int64()),
            pa.array(prefixes, pa.list_(pa.int64())),
            pa.array(bits, pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "doc", "size", "node", "prefix", "bits"])


def set_key(found: np.ndarray) -> np.int64:
    """64-bit identity of a set."""
    total = mixed(found * np.uint64(0xD6E8FEB86659FD93) + np.uint64(1)).sum(dtype=np.uint64)
    return mixed(np.array([total + np.uint64(len(found))])).view(np.int64)[0]


def bitmap(found: np.ndarray, percent: int) -> bytes:
    """A bitmap of a set. A bit tells whether an odd number of shingles fall on it.

    There are several bits for each shingle by which sets of this size may differ
    and still be similar. Then few differences share a bit, and in large groups of
    near copies hardly a pair passes that the exact comparison would reject.
    """
    size, differ = LEAST_BITS, 2 * len(found) * (100 - percent) / (100 + percent)
    while size < 8 * differ:
        size *= 2
    counts = np.bincount((found % np.uint64(size)).astype(np.int64), minlength=size)
    return np.packbits(counts & 1).tobytes()


def bitmap_rows(bits: list[bytes], size: int) -> np.ndarray:
    """Bitmaps as rows of ``size`` bytes; longer ones are folded, which keeps their meaning."""
    if any(len(x) != size for x in bits):
        bits = [np.bitwise_xor.reduce(np.frombuffer(x, np.uint8).reshape(-1, size), axis=0).tobytes() for x in bits]
    return np.frombuffer(b"".join(bits), np.uint64).reshape(len(bits), -1)


def most_overlap(bits_a: np.ndarray, bits_b: np.ndarray, a, b):
    """Upper bound of the overlap of sets of sizes ``a`` and ``b``: each differing bit takes a shingle of only one."""
    different = np.bitwise_count(bits_a ^ bits_b).sum(axis=-1, dtype=np.int64)
    return np.minimum((a + b - different) // 2, np.minimum(a, b))


def similar(overlap, a, b, percent: int):
    """Whether the overlap is at least ``percent`` of the union, in whole numbers."""
    return 100 * overlap >= percent * (a + b - overlap)


def possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose bitmaps allow enough overlap."""

    @F.pandas_udf("boolean")
    def may_link(bits_a: pd.Series, a: pd.Series, bits_b: pd.Series, b: pd.Series) -> pd.Series:
        sizes = np.minimum(bits_a.map(len), bits_b.map(len)).to_numpy()
        a, b, result = a.to_numpy(), b.to_numpy(), np.zeros(len(a), bool)
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            rows = [bitmap_rows(x.iloc[own].tolist(), size) for x in (bits_a, bits_b)]
            result[own] = similar(most_overlap(*rows, a[own], b[own]), a[own], b[own], percent)
        return pd.Series(result)

    left = nodes.select(F.col("node").alias("a"), F.col("bits").alias("bits_a"), F.col("size").alias("size_a"))
    right = nodes.select(F.col("node").alias("b"), F.col("bits").alias("bits_b"), F.col("size").alias("size_b"))
    joined = pairs.join(left, "a").join(right, "b")
    return joined.where(may_link("bits_a", "size_a", "bits_b", "size_b")).select("a", "b")


def verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar, by exact intersection of sorted arrays.

    Only here texts are moved, those of the pairs. They go packed, and sets are made of
    them again: that takes a fraction of the space.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1 << 20):
            left, right = (unpacked(batch, column) for column in ("packed_a", "packed_b"))
            keep = []
            for x, y in zip(shingle_sets(left, width), shingle_sets(right, width)):
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                keep.append(bool(similar(int((y[at] == x).sum()), len(x), len(y), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    either = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    packed = texts.select("doc", "text").mapInArrow(pack, "doc long, packed binary")
    sets = packed.join(nodes.join(either, "node").select("node", "doc"), "doc")
    sets = kept(sets.groupBy("node").agg(F.first("packed").alias("packed")), "similar")
    left = sets.select(F.col("node").alias("a"), F.col("packed").alias("packed_a"))
    right = sets.select(F.col("node").alias("b"), F.col("packed").alias("packed_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "packed_a", "packed_b")
    links = kept(both.mapInArrow(linked, "a long, b long"), "similar")
    discard(sets)
    return links


def open_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of different groups in each block whose bitmaps allow enough overlap.

    Rows arrive sorted by block; a block has ``2 * BLOCK_ROWS`` rows or so.
    """
    held = None
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        block = held["block"].to_numpy()
        cut = int(np.searchsorted(block, block[-1])) if (np.diff(block) >= 0).all() else last_change(block)
        if cut:
            yield from pairs_of(held.slice(0, cut), percent)
            held = held.slice(cut)
    if held is not None:
        yield from pairs_of(held, percent)


def pairs_of(rows: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    block, node, size, group = (rows[c].to_numpy() for c in ("block", "node", "size", "component"))
    bits = rows["bits"].to_pylist()
    ends = [*(np.flatnonzero(np.diff(block)) + 1), len(block)]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    begin = 0
    for end in ends:
        words = bitmap_rows(bits[begin:end], min(map(len, bits[begin:end])))
        for i in range(begin, end - 1):
            rest = slice(i + 1, end)
            a, b = size[i], size[rest]
            may = similar(most_overlap(words[i - begin], words[i - begin + 1 :], a, b), a, b, percent)
            may &= group[i] != group[rest]
            if may.any():
                other = node[rest][may]
                found.append((np.minimum(node[i], other), np.maximum(node[i], other)))
        begin = end
    if found:
        a, b = (np.concatenate(x) for x in zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def group_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    Two documents link when their sets of ``width``-word shingles overlap by at
    least ``percent`` of their union; component_id is the smallest doc_id that
    links reach. Texts without words (null, empty, white space) link with
    nothing. Rows that share a doc_id are judged one by one; a null doc_id
    takes part and is never the smallest. Other columns are ignored. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    doc = F.xxhash64("doc_id", F.col("doc_id").isNull(), "text").alias("doc")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), doc, "text")
    levels = spark.sparkContext.broadcast(frequency_levels(docs, width))

    def described(batches):
        return describe_sets(batches, width, percent, levels.value)

    schema = "doc_id long, doc long, size long, node long, prefix array<long>, bits binary"
    described_rows = kept(texts.mapInArrow(described, schema), "similar")
    rows = kept(described_rows.select("doc_id", "size", "node"), "similar")
    first = [F.first(c).alias(c) for c in ("size", "prefix", "bits")]
    nodes = described_rows.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("doc").alias("doc"), *first)
    nodes = kept(nodes, "similar")
    discard(described_rows)

    tiles = shared_tiles(nodes, percent)
    central = kept(possible(central_pairs(tiles), nodes, percent), "similar")
    edges = verified(central, nodes, texts, width, percent)
    groups = components(edges)
    rest = kept(remaining_pairs(tiles, groups, nodes, percent), "similar")
    discard(tiles, central, groups)
    more = verified(rest, nodes, texts, width, percent)
    groups = components(edges.unionByName(more))

    named = nodes.join(groups, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    answer = kept(named.join(smallest, "component").select("node", "component_id"), "similar")
    discard(nodes, edges, rest, more, groups)
    return rows.join(answer, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def shared_tiles(nodes: DataFrame, percent: int) -> DataFrame:
    """(tile, node, size, rank) of all tiles with two sets or more.

    A band spans sizes within one step of similarity, so similar sets lie in
    the same or in neighbouring bands; each set enters its own and the next.
    ``rank`` grows with the share of a set's first shingles that others have too.
    """
    step = math.log(100 / percent) if percent < 100 else 1.0
    entries = nodes.select("node", F.explode("prefix").alias("key"))
    shared = entries.groupBy("key").count().where("count > 1")
    entries = kept(entries.join(shared.select("key"), "key"), "similar")
    rank = entries.groupBy("node").count().join(nodes.select("node", "size", F.size("prefix").alias("length")), "node")
    rank = rank.select("node", "size", (F.col("count") / F.col("length")).alias("rank"))
    band = F.floor(F.log("size") / step)
    banded = entries.join(rank, "node").select("node", "size", "rank", F.explode(F.array(band, band + 1)).alias("band"), "key")
    banded = kept(banded.select("node", "size", "rank", F.xxhash64("key", "band").alias("tile")), "similar")
    several = banded.groupBy("tile").count().where("count > 1")
    tiles = kept(banded.join(several.select("tile"), "tile"), "similar")
    discard(entries, banded)
    return tiles


def central_pairs(tiles: DataFrame) -> DataFrame:
    """Each set with the most central set of each of its tiles."""
    centre = tiles.groupBy("tile").agg(F.max(F.struct("rank", "node")).getField("node").alias("centre"))
    pairs = tiles.join(centre, "tile").where("node <> centre")
    return pairs.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()


def remaining_pairs(tiles: DataFrame, groups: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different groups that share a tile and may be similar.

    A tile of more than ``BLOCK_ROWS`` sets is split into parts, and every two
    parts meet in a block of their own.
    """
    named = tiles.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = named.groupBy("tile").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("rows")
    )
    several = several.where("low <> high").select("tile", F.ceil(F.col("rows") / BLOCK_ROWS).alias("parts"))
    parted = named.join(several, "tile").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    met = parted.withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
    block = F.xxhash64("tile", F.least("part", "other"), F.greatest("part", "other"))
    met = met.select(block.alias("block"), "node", "size", "component")
    met = met.join(nodes.select("node", "bits"), "node").repartition("block").sortWithinPartitions("block")
    return met.mapInArrow(partial(open_pairs, percent=percent), "a long, b long").distinct()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups the table of documents by 3-word shingles that overlap by 90%."""
    return group_similar(read_table(spark, data_dir, "documents"), width=3, percent=90)
