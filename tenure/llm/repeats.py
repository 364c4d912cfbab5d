"""Removes passages that occur more than once in a corpus, byte for byte.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else. Equal strings have equal content, so they agree on the smallest hash among
their k-byte pieces; strings are dealt to tasks by that hash. In every task a
Burrows-Wheeler transform of the dealt text is searched breadth first: backward
extension finds the borders between suffixes by increasing common prefix, and
stops at ``length``. Neighbours without a border by then share ``length`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.shingles import mixed
from tenure.llm.tables import kept, last_change, pack, portions, read_table, unpacked, utf8

CHUNK_BYTES = 1 << 17
INDEX_BYTES = 1 << 18
GROUP_ROWS = 2000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Hasher:
    """Hashes of all pieces of a byte array from one running sum."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def load(self, data: np.ndarray) -> None:
        if len(self.up) <= len(data):
            size = 2 * len(data) + 1
            self.up, self.down = (np.full(size, x, np.uint64) for x in (_BASE, _INVERSE))
            self.up[0] = self.down[0] = 1
            np.multiply.accumulate(self.up, out=self.up)
            np.multiply.accumulate(self.down, out=self.down)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[: len(data)], out=self.sums[1:])

    def pieces(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.down[begin])

    def every(self, size: int) -> np.ndarray:
        """Hashes of the pieces of ``size`` bytes at all positions."""
        count = len(self.sums) - size
        return mixed((self.sums[size:] - self.sums[:count]) * self.down[:count])


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, from running minima inside blocks."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def segments(texts: list[bytes], length: int, hasher: Hasher) -> Iterator[tuple[np.ndarray, ...]]:
    """Per text: key, first position, number of strings and own hash of each segment, and whether it may repeat itself.

    A segment is a run of neighbouring strings with the same smallest piece. It
    can only hold equal strings if that piece leaves the window at the front
    and is still the smallest, so occurs again.
    """
    piece = length // 2 - length // 50
    width = length - piece + 1
    at = 0
    none = np.empty(0, np.int64)
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= CHUNK_BYTES):
            size += len(texts[end])
            end += 1
        if size < length:
            yield from [(none,) * 5] * (end - at)
            at = end
            continue
        data = np.frombuffer(b"".join(texts[at:end]), np.uint8)
        hasher.load(data)
        pieces = hasher.every(piece)
        key = smallest_in_window(pieces, width)
        leaves = pieces[: len(key)] == key
        key = key.view(np.int64)
        begin = 0
        for text in texts[at:end]:
            count = len(text) - length + 1
            if count > 0:
                own = key[begin : begin + count]
                first = np.flatnonzero(np.diff(own, prepend=~own[0]))
                runs = np.diff(first, append=count)
                if runs.max() > width:  # text that repeats itself within the window
                    cuts = [np.arange(a, a + n, width) for a, n in zip(first, runs)]
                    first = np.concatenate(cuts)
                    runs = np.diff(first, append=count)
                whole = hasher.pieces(begin + first, begin + first + runs + length - 1) + runs.astype(np.uint64)
                stays = leaves[begin : begin + count].copy()
                stays[first + runs - 1] = False
                yield own[first], first, runs, whole.view(np.int64), np.logical_or.reduceat(stays, first)
            else:
                yield (none,) * 5
            begin += len(text)
        at = end


def find_keys(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    for batch in portions(batches):
        found = segments(utf8(batch["text"]), length, hasher)
        keys = [np.concatenate([key, key[loops.astype(bool)]]) for key, _, _, _, loops in found]
        yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(keys, pa.list_(pa.int64()))], names=["doc", "keys"])


def find_segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """One row for each segment whose key other segments have too."""
    hasher = Hasher()
    for batch in portions(batches, 1 << 20):
        found = segments(unpacked(batch), length, hasher)
        out: list[list[np.ndarray]] = [[], [], [], [], [], [], []]
        for doc, rows, shared, (key, *rest) in zip(
            batch["doc"].to_pylist(), batch["rows"].to_pylist(), batch["keys"], found
        ):
            wanted = np.isin(key, shared.values.to_numpy())
            for column, values in zip(out, (np.full(len(key), doc), np.full(len(key), rows), key, *rest)):
                column.append(values[wanted].astype(np.int64))
        arrays = [pa.array(np.concatenate(x)) for x in out]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc", "rows", "key", "first", "count", "whole", "loops"])


def cut_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text of the segments listed with each document."""
    for batch in portions(batches, 1 << 20):
        for doc, text, wanted in zip(batch["doc"].to_pylist(), unpacked(batch), batch["wanted"].to_pylist()):
            rows = [(doc, w["key"], w["first"], text[w["first"] : w["first"] + w["count"] + length - 1]) for w in wanted]
            arrays = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc", "key", "first", "string"])


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text``, read as a ring, by the ``depth`` symbols (or more) from there; ties in any order."""
    n, known = len(text), 7
    value = np.zeros(n, np.int64)
    for k in range(known):
        value = value * 512 + np.roll(text, -k)
    order = np.argsort(value, kind="stable")
    new = np.concatenate([[True], np.diff(value[order]) != 0])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while known < depth:
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(tied):
            break
        at = order[tied]
        pair = rank[at] * n + rank[(at + known) % n]
        sort = np.argsort(pair, kind="stable")
        order[tied], pair = at[sort], pair[sort]
        new[tied] = np.concatenate([[True], np.diff(pair) != 0])
        start = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank[order[tied]] = start[tied]
        known *= 2
    return order


def repeated_strings(text: np.ndarray, length: int) -> np.ndarray:
    """For each position, whether the ``length`` symbols from it on also start elsewhere in ``text``.

    The text is read as a ring; it should end with a symbol that matches nothing.
    ``border[i]`` says that suffixes i-1 and i of the sorted order share fewer
    symbols than searched so far. An interval of suffixes with a common prefix
    w is extended by each symbol c before it: the suffixes with prefix cw end at
    the image of the last c. If no border is there yet, one is set, and the new
    interval is searched in the next step. So each border is set once.
    """
    n = len(text)
    order = suffix_order(text, length)
    before = text[order - 1]
    sources = np.argsort(before, kind="stable")
    image = np.empty(n, np.int64)
    image[sources] = np.arange(n)
    same = before[sources[1:]] == before[sources[:-1]]
    following = np.full(n, n, np.int64)
    following[sources[:-1][same]] = sources[1:][same]

    border = np.zeros(n + 1, bool)
    border[0] = True
    ends = np.append(np.flatnonzero(~same) + 1, n)
    for _ in range(length):
        border[ends] = True
        if _ == length - 1 or not len(ends):
            break
        borders = np.flatnonzero(border)
        begins = borders[np.searchsorted(borders, ends) - 1]
        sizes = ends - begins
        offsets = np.cumsum(sizes) - sizes
        inside = np.arange(sizes.sum()) + np.repeat(begins - offsets, sizes)
        last = inside[following[inside] >= np.repeat(ends, sizes)]
        ends = image[last] + 1
        ends = ends[~border[ends]]
    alone = border[:-1] & border[1:]
    found = np.empty(n, bool)
    found[order] = ~alone
    return found


def search_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Byte ranges of each document that repeated strings cover. Rows arrive sorted by key."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in portions(batches, INDEX_BYTES):
        held.append(batch)
        size += batch["string"].nbytes
        if size >= INDEX_BYTES:
            rows = pa.Table.from_batches(held)
            cut = last_change(rows["key"].to_numpy())
            yield from covered(rows.slice(0, cut), length)
            held = rows.slice(cut).to_batches()
            size = sum(x["string"].nbytes for x in held) if cut else 0
    if held:
        yield from covered(pa.Table.from_batches(held), length)


def covered(rows: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    if not rows.num_rows:
        return
    strings = rows["string"].to_pylist()
    # Symbol 0 ends each string. No string of the wanted length crosses it unnoticed.
    sizes = np.array([len(s) for s in strings])
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.int64) + 1
    text[starts + sizes] = 0
    found = repeated_strings(text, length)
    valid = np.zeros(len(text) + 1, np.int64)
    valid[starts] += 1
    valid[starts + sizes - length + 1] -= 1
    found &= np.cumsum(valid[:-1]) > 0
    edges = np.flatnonzero(np.diff(found, prepend=False, append=False))
    begin, end = edges[::2], edges[1::2]
    row = np.searchsorted(starts, begin, side="right") - 1
    shift = rows["first"].to_numpy()[row] - starts[row]
    arrays = [rows["doc"].to_numpy()[row], begin + shift, end + shift + length - 1]
    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in arrays], names=["doc", "begin", "end"])


def hash_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the single strings of each segment, for groups too large to index together."""
    hasher = Hasher()
    for batch in portions(batches, 1 << 20):
        for doc, first, string in zip(batch["doc"].to_pylist(), batch["first"].to_pylist(), batch["string"].to_pylist()):
            data = np.frombuffer(string, np.uint8)
            hasher.load(data)
            low = hasher.every(length).view(np.int64)
            hasher.load(data[::-1])
            high = hasher.every(length)[::-1].view(np.int64)
            place = np.arange(len(low)) + first
            arrays = [pa.array(x) for x in (np.full(len(low), doc), place, low, high)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc", "begin", "low", "high"])


def remove_covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document without the listed byte ranges."""
    for batch in portions(batches, 1 << 20):
        removed, spans, rest = [], [], []
        for text, ranges in zip(unpacked(batch), batch["ranges"].to_pylist()):
            runs: list[list[int]] = []
            for begin, end in sorted((r["begin"], r["end"]) for r in ranges):
                if runs and begin <= runs[-1][1]:
                    runs[-1][1] = max(end, runs[-1][1])
                else:
                    runs.append([begin, end])
            removed.append(sum(end - begin for begin, end in runs))
            spans.append(len(runs))
            stays = zip([0, *(end for _, end in runs)], [*(begin for begin, _ in runs), len(text)])
            rest.append(b"".join(text[a:b] for a, b in stays))
        arrays = [batch["doc"], pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(rest, pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc", "n_removed", "n_spans", "kept"])


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """(doc, packed, ranges) of all documents that hold repeated strings. ``texts`` has doc and text."""
    long_enough = texts.where(F.octet_length("text") >= length)
    keys = long_enough.mapInArrow(partial(find_keys, length=length), "doc long, keys array<long>")
    keys = keys.select("doc", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    suspects = keys.join(shared, "key").groupBy("doc").agg(F.collect_set("key").alias("keys"))
    packed = long_enough.mapInArrow(pack, "doc long, packed binary")
    # Equal rows have the same key; they are kept once and counted.
    suspects = packed.join(suspects, "doc").groupBy("doc").agg(
        F.first("packed").alias("packed"), F.first("keys").alias("keys"), F.count("*").alias("rows")
    )
    suspects = kept(suspects, "repeats")

    found = suspects.mapInArrow(
        partial(find_segments, length=length), "doc long, rows long, key long, first long, count long, whole long, loops long"
    )
    found = kept(found, "repeats")
    distinct = found.groupBy("key", "whole").agg(
        F.sum("rows").alias("copies"), F.min(F.struct("doc", "first", "count")).alias("at"), F.max("loops").alias("loops")
    )
    distinct = kept(distinct, "repeats")
    groups = distinct.groupBy("key").agg(F.count("*").alias("members"), F.max("loops").alias("loops"))
    groups = groups.where("members > 1 OR loops > 0").drop("loops")

    several = distinct.where("copies > 1").select("key", "whole")
    full = found.join(several, ["key", "whole"]).select(
        "doc", F.col("first").alias("begin"), (F.col("first") + F.col("count") + length - 1).alias("end")
    )
    wanted = distinct.join(groups, "key").select("key", "at.*", "members")
    wanted = wanted.groupBy("doc").agg(F.collect_list(F.struct("key", "first", "count", "members")).alias("wanted"))
    schema = "doc long, key long, first long, string binary"
    listed = suspects.select("doc", "packed").join(wanted, "doc")
    crowded = F.filter("wanted", lambda w: w["members"] > GROUP_ROWS)
    usual = F.filter("wanted", lambda w: w["members"] <= GROUP_ROWS)

    strings = listed.withColumn("wanted", usual).where("size(wanted) > 0")
    strings = strings.mapInArrow(partial(cut_strings, length=length), schema)
    strings = strings.repartition("key").sortWithinPartitions("key")
    indexed = strings.mapInArrow(partial(search_strings, length=length), "doc long, begin long, end long")

    hashed = listed.withColumn("wanted", crowded).where("size(wanted) > 0")
    hashed = hashed.mapInArrow(partial(cut_strings, length=length), schema)
    hashed = hashed.mapInArrow(partial(hash_strings, length=length), "doc long, begin long, low long, high long")
    hashed = kept(hashed, "repeats")
    again = hashed.groupBy("low", "high").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    again = hashed.join(again, ["low", "high"]).select("doc", "begin", (F.col("begin") + length).alias("end"))

    ranges = full.unionByName(indexed).unionByName(again)
    ranges = ranges.groupBy("doc").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
    return suspects.select("doc", "packed").join(ranges, "doc")


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``doc``, a key that only rows with the same id and text share."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.withColumn("doc", F.xxhash64("doc_id", F.col("doc_id").isNull(), "text"))


def without_repeats(texts: DataFrame, length: int = 200) -> DataFrame:
    """(doc, n_removed, n_spans, kept) of the documents that lose something.

    ``texts`` has columns doc, a key, and text; others are ignored. ``kept``
    holds the remaining bytes; n_spans counts the removed runs. Rows with the
    same key and text repeat each other and give one row here. Texts shorter
    than ``length`` bytes, null and empty ones included, lose nothing, so they
    have no row. An empty table gives an empty result.
    """
    changed = repeated_ranges(texts.select("doc", "text"), length)
    return changed.mapInArrow(remove_covered, "doc long, n_removed long, n_spans long, kept binary")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that repeat.

    Texts that lose nothing are hashed where they are read and never shuffled.
    """
    texts = keyed(read_table(spark, data_dir, "documents"))
    changed = without_repeats(texts).select("doc", "n_removed", "n_spans", F.sha2("kept", 256).alias("rest"))
    rows = texts.select(
        "doc_id", "doc", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("whole")
    )
    return rows.join(changed, "doc", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("rest", "whole").alias("kept_sha256"),
    )
