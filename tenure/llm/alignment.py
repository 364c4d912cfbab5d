"""Which tokens of two tokenizers cover the same text.

Both token sequences of a text end at ascending byte offsets. The shorter list
of ends is looked up in the longer one by galloping search; common ends cut the
text into groups, and the ranks found tell which tokens overlap.

How many documents hold a pair of overlapping tokens needs the whole corpus. So
texts are handled in chunks of bounded size, each with a dictionary of the pairs
in it. Only dictionaries are joined with the counts, never single pairs of texts.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.tables import kept, portions, read_table

CHUNK_BYTES = 1 << 24
BATCH_BYTES = 1 << 21
STRIDE = 16
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_BYTES = b"\xff\xff"

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
CHUNKS = f"chunk long, {DOCUMENT}, places array<int>, times array<int>, pair long, docs long, place int"


class ByteTokenizer:
    """A byte-level BPE read from a tokenizer's JSON description. Special tokens in texts are plain text."""

    def __init__(self, description: bytes) -> None:
        model = json.loads(description)
        split = model["pre_tokenizer"]
        if model["model"]["type"] != "BPE" or split["type"] != "ByteLevel" or not split.get("use_regex", True):
            raise ValueError("the tokenizer is no byte-level BPE")
        # Printable bytes stand for themselves, the others for characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        self.byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        vocabulary = model["model"]["vocab"]
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["model"]["merges"]]
        order = dict.fromkeys([*self.byte, *merged])
        self.ids = np.array([vocabulary[t] for t in order], np.int64)
        ranks = {self.decoded(t): i for i, t in enumerate(order)}
        self.encoder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [NO_BYTES] * (max(vocabulary.values()) + 1)
        for token in order:
            self.bytes[vocabulary[token]] = self.decoded(token)

    def decoded(self, token: str) -> bytes:
        return bytes(self.byte[c] for c in token)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.ids[np.array(self.encoder.encode_ordinary(" " + t), np.int64)] for t in texts]


class PieceTokenizer:
    """A sentencepiece model. It puts a space before each text by itself."""

    def __init__(self, model: bytes) -> None:
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(self.encoder.get_piece_size())
        self.bytes = [
            bytes([int(p[1:-1], 16)]) if self.encoder.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in zip(every, self.encoder.id_to_piece(list(every)))
        ]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x, np.int64) for x in self.encoder.encode(texts, num_threads=1)]


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each of ``short`` the first place in ``long`` with at least that value.

    Both ascend, and ``long`` ends no earlier. Every ``STRIDE``-th value is looked
    up first. The others start from its place, double their steps until they
    have passed the value, and halve the last step. All of them move at once.
    """
    if len(short) <= STRIDE:
        low = np.zeros(len(short), np.int64)
    else:
        low = np.repeat(gallop(short[::STRIDE], long), STRIDE)[: len(short)]
    high, step, last = low.copy(), 1, len(long) - 1
    moving = np.flatnonzero(long[high] < short)
    while len(moving):
        low[moving] = high[moving] + 1
        high[moving] = np.minimum(high[moving] + step, last)
        step *= 2
        moving = moving[long[high[moving]] < short[moving]]
    moving = np.flatnonzero(low < high)
    while len(moving):
        middle = (low[moving] + high[moving]) >> 1
        before = long[middle] < short[moving]
        low[moving[before]] = middle[before] + 1
        high[moving[~before]] = middle[~before]
        moving = moving[low[moving] < high[moving]]
    return low


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The common ends (places in a, places in b), and all pairs of tokens that overlap (places in a, in b)."""
    if len(ends_a) > len(ends_b):
        common_b, common_a, link_b, link_a = overlaps(ends_b, ends_a)
        return common_a, common_b, link_a, link_b
    last = gallop(ends_a, ends_b)
    equal = ends_b[last] == ends_a
    first = np.append(0, (last + equal)[:-1])
    counts = last - first + 1
    link_a = np.repeat(np.arange(len(ends_a)), counts)
    link_b = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
    return np.flatnonzero(equal), last[equal], link_a, link_b


@dataclass
class Aligned:
    """Texts one after the other: figures of each, and its distinct pairs with how often they overlap."""

    figures: dict[str, np.ndarray | list[str]]
    pairs: np.ndarray
    times: np.ndarray
    counts: np.ndarray


class Aligner:
    """Aligns texts under a byte-level BPE (a) and a sentencepiece model (b)."""

    def __init__(self, model_a: bytes, model_b: bytes) -> None:
        self.a, self.b = ByteTokenizer(model_a), PieceTokenizer(model_b)
        names = [b"%d" % i for i in range(max(len(self.a.bytes), len(self.b.bytes)))]
        # By twice the id, and one more where a group's tokens of that kind end.
        self.names = [n + s for names_of, mark in ((self.a, b"|"), (self.b, b";")) for n in names[: len(names_of.bytes)] for s in (b",", mark)]

    def encoded(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids under both; none where a text is empty or either one's bytes do not give it back."""
        present = [t or "" for t in texts]
        none, found = np.empty(0, np.int64), []
        for text, a, b in zip(present, self.a.encode(present), self.b.encode(present)):
            whole = b" " + text.encode()
            same = text and all(b"".join(map(m.bytes.__getitem__, x.tolist())) == whole for m, x in ((self.a, a), (self.b, b)))
            found.append((a, b) if same else (none, none))
        return [a for a, _ in found], [b for _, b in found]

    def align(self, texts: list[str | None]) -> Aligned:
        each_a, each_b = self.encoded(texts)
        n_a, n_b = (np.array([len(x) for x in each], np.int64) for each in (each_a, each_b))
        docs = np.arange(len(texts))
        if not n_a.sum():
            zeros, none = np.zeros(len(texts), np.int64), np.empty(0, np.int64)
            return Aligned(dict(n_a=zeros, n_b=zeros, n_groups=zeros, n_links=zeros, groups_sha256=[""] * len(texts)), none, none, zeros)
        ids_a, ids_b = np.concatenate(each_a), np.concatenate(each_b)
        ends_a, ends_b = (np.cumsum(np.array([len(x) for x in m.bytes])[ids]) for m, ids in ((self.a, ids_a), (self.b, ids_b)))
        cut_a, cut_b, link_a, link_b = overlaps(ends_a, ends_b)
        doc_a = np.repeat(docs, n_a)

        doc, size_a, size_b = doc_a[link_a], len(self.a.bytes), len(self.b.bytes)
        code = np.sort((doc * size_a + ids_a[link_a]) * size_b + ids_b[link_b])
        new = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
        rest, id_b = np.divmod(code[new], size_b)
        doc_of, id_a = np.divmod(rest, size_a)
        return Aligned(
            dict(
                n_a=n_a,
                n_b=n_b,
                n_groups=np.bincount(doc_a[cut_a], minlength=len(docs)),
                n_links=np.bincount(doc, minlength=len(docs)),
                groups_sha256=self.digests(ids_a, ids_b, cut_a, cut_b, n_a + n_b),
            ),
            (id_a << 32) | id_b,
            np.diff(np.append(new, len(code))),
            np.bincount(doc_of, minlength=len(docs)),
        )

    def digests(self, ids_a: np.ndarray, ids_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, lengths: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        written = np.empty(len(ids_a) + len(ids_b), np.int64)
        for ids, cut, other, first in ((ids_a, cut_a, np.append(0, cut_b + 1), 0), (ids_b, cut_b, cut_a + 1, 2 * len(self.a.bytes))):
            ends = np.zeros(len(ids), np.int64)
            ends[cut] = 1
            group = np.cumsum(ends) - ends
            written[np.arange(len(ids)) + other[group]] = first + 2 * ids + ends
        stops = np.cumsum(lengths)
        names = (b"".join(map(self.names.__getitem__, written[e - n : e].tolist()))[:-1] for e, n in zip(stops, lengths))
        return [hashlib.sha256(x).hexdigest() if x else "" for x in names]


def chunk_rows(chunk: int, ids: list[pa.Array], parts: list[Aligned]) -> Iterator[pa.RecordBatch]:
    """The documents of one chunk, their pairs as places in its dictionary; then the dictionary."""
    schema = pa.schema(
        [("chunk", pa.int64()), ("doc_id", pa.int64())]
        + [(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")]
        + [("groups_sha256", pa.string()), ("places", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))]
        + [("pair", pa.int64()), ("docs", pa.int64()), ("place", pa.int32())]
    )

    def batch(rows: int, **columns: pa.Array) -> pa.RecordBatch:
        given = {"chunk": pa.array(np.full(rows, chunk))} | columns
        return pa.RecordBatch.from_arrays([given.get(f.name, pa.nulls(rows, f.type)) for f in schema], schema=schema)

    pairs, places, docs = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True, return_counts=True)
    at = 0
    for doc_id, part in zip(ids, parts):
        offsets = pa.array(np.append(0, np.cumsum(part.counts)), pa.int32())
        own = places[at : at + len(part.pairs)]
        at += len(part.pairs)
        yield batch(
            len(doc_id),
            doc_id=doc_id,
            places=pa.ListArray.from_arrays(offsets, pa.array(own, pa.int32())),
            times=pa.ListArray.from_arrays(offsets, pa.array(part.times, pa.int32())),
            **{k: pa.array(v) for k, v in part.figures.items()},
        )
    for begin in range(0, len(pairs), 1 << 16):
        own = slice(begin, begin + (1 << 16))
        place = pa.array(np.arange(len(pairs))[own], pa.int32())
        yield batch(len(place), pair=pa.array(pairs[own]), docs=pa.array(docs[own]), place=place)


def with_counts(documents: pa.Table, dictionary: pa.Table) -> pa.Table:
    """Adds n_best and count_sum to the documents of one chunk."""
    count, best = np.zeros((2, len(dictionary)), np.int64)
    place = dictionary["place"].to_numpy()
    count[place], best[place] = dictionary["count"].to_numpy(), dictionary["best"].to_numpy()
    n_best, count_sum = [], []
    for part in documents.select(["places", "times"]).to_batches(max_chunksize=256):
        places, times = (part[c].flatten().to_numpy() for c in ("places", "times"))
        stops = np.cumsum(part["places"].value_lengths().to_numpy())
        for values, out in ((best, n_best), (count, count_sum)):
            total = np.append(0, np.cumsum(values[places] * times))[np.append(0, stops)]
            out.extend(np.diff(total))
    documents = documents.drop_columns(["chunk", "places", "times"])
    return documents.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))


def align(docs: DataFrame, model_a: bytes, model_b: bytes) -> DataFrame:
    """How the tokens of two tokenizers align in each row of ``docs`` (doc_id, text).

    ``model_a`` is the JSON description of a byte-level BPE, ``model_b`` a
    sentencepiece model; both get a space before the text. Per row: n_a and n_b
    tokens, n_groups (pieces between byte offsets where tokens of both end),
    n_links (pairs of tokens with a byte in common), count_sum (over these links,
    how many rows of ``docs`` have that pair of ids linked), n_best (links whose
    pair no other pair with the same first id beats in that count), groups_sha256.

    A row whose text is null, empty or not given back byte for byte by both
    tokenizers has zeros and an empty digest. Repeated rows count one by one, null
    ids are kept, other columns are ignored, and an empty table gives an empty result.
    """
    models = docs.sparkSession.sparkContext.broadcast((model_a, model_b))

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*models.value)
        chunk, size, ids, parts = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in portions(batches, BATCH_BYTES):
            ids.append(batch["doc_id"])
            parts.append(aligner.align(batch["text"].to_pylist()))
            size += batch.nbytes
            if size >= CHUNK_BYTES:
                yield from chunk_rows(chunk, ids, parts)
                chunk, size, ids, parts = chunk + 1, 0, [], []
        if parts:
            yield from chunk_rows(chunk, ids, parts)

    rows = kept(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(chunked, CHUNKS), "alignment")
    dictionary = rows.where("pair is not null").select("chunk", "place", "pair", "docs")
    counts = kept(dictionary.groupBy("pair").agg(F.sum("docs").alias("count")), "alignment")
    first = F.shiftright("pair", 32).alias("first")
    # At most one row for each id of the first tokenizer.
    most = counts.groupBy(first).agg(F.max("count").alias("most"))
    counts = counts.select("pair", "count", first).join(F.broadcast(most), "first")
    counts = counts.select("pair", "count", (F.col("count") == F.col("most")).cast("int").alias("best"))
    dictionary = dictionary.select("chunk", "place", "pair").join(counts, "pair")
    dictionary = dictionary.select(F.col("chunk").alias("of_chunk"), "place", "count", "best")

    documents = rows.where("pair is null").select("chunk", *[c.split()[0] for c in DOCUMENT.split(", ")], "places", "times")
    both = documents.groupBy("chunk").cogroup(dictionary.groupBy("of_chunk"))
    return both.applyInArrow(with_counts, f"{DOCUMENT}, n_best long, count_sum long")


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligns the two tokenizers of the folder ``TOKENIZER_DIR`` over the table of documents."""
    models = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            models.append(file.read())
    return align(read_table(spark, data_dir, "documents"), *models)
