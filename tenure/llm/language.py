"""Language identification by a recurrent network over bytes.

The network labels every byte of a text; the mean of these labels decides. It
is trained on excerpts of labelled documents, a bounded number per language,
and on noise. What it takes for noise, far more than any labelled text of that
length, is foreign: in no language that it has learned.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenure.llm.gru import STEPS, Network
from tenure.llm.similar import utf8
from tenure.llm.tables import read_table

EXCERPTS_PER_LANGUAGE = 1000
EXCERPT_CHARS = 150
# Of so many excerpts one never trains the network, but shows how clean text scores.
HELD_BACK = 11
# A text is foreign below this part of the score that 98% of clean excerpts of its length reach.
LEAST_OF_CLEAN = 0.3
LENGTHS = (8, 16, 32, 64, EXCERPT_CHARS)
WINDOWS_PER_STEP = 2048
CHUNK_BYTES = 1 << 21
UNKNOWN = "und"
HAS_LETTER = r"\p{L}"


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts cut into rows of ``STEPS`` bytes, zeros after each end, and the rows each text has."""
    counts = np.array([-(-len(t) // STEPS) for t in texts], np.int64)
    padded = b"".join(t.ljust(n * STEPS, b"\0") for t, n in zip(texts, counts.tolist()))
    return np.frombuffer(padded, np.uint8).reshape(-1, STEPS), counts


def noise(excerpts: list[str], seed: int = 13) -> list[bytes]:
    """Texts in no language: shuffled excerpts, random bytes, symbols, and letters of scripts not in ``excerpts``."""
    rng, known = random.Random(seed), set("".join(excerpts))
    made = []
    for at, text in enumerate(excerpts):
        first = rng.randrange(0x100, 0xD000)
        letters = [chr(c) for c in range(first, first + 64)]
        if at % 4 == 0 or (at % 4 == 3 and not known.isdisjoint(letters)):
            made.append("".join(rng.sample(text, len(text))).encode())
        elif at % 4 == 1:
            made.append(bytes(rng.choices(range(1, 256), k=EXCERPT_CHARS)))
        elif at % 4 == 2:
            made.append(bytes(rng.choices(range(33, 127), k=EXCERPT_CHARS)))
        else:
            made.append("".join(rng.choices([*letters, " "], [1] * 64 + [10], k=EXCERPT_CHARS // 2)).encode())
    return made


def train(labelled: DataFrame) -> tuple[Network, list[str], np.ndarray] | None:
    """A network fitted to ``labelled`` (text, lang), its languages and, for each, the least score at each of ``LENGTHS``; None without usable rows.

    The network has one label more than there are languages, for noise.

    From each language come at most ``EXCERPTS_PER_LANGUAGE`` different
    excerpts, from places and documents that a hash of the text picks.
    """
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(1))).cast("int") + 1
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(HAS_LETTER))
    excerpts = usable.select("lang", F.substring("text", place, EXCERPT_CHARS).alias("excerpt"))
    excerpts = excerpts.withColumn("hash", F.xxhash64("excerpt"))
    # Hashes are spread evenly, so the smallest ones lie below a bound that the
    # number of excerpts gives; only those are sorted, a few thousand per language.
    share = F.least(F.lit(1.0), 4.0 * EXCERPTS_PER_LANGUAGE / F.approx_count_distinct("hash"))
    bounds = excerpts.groupBy("lang").agg((share * 2.0**64 - 2.0**63).alias("bound"))
    # One row for each language; without the hint a whole language would be shuffled into one task.
    low = excerpts.join(F.broadcast(bounds), "lang").where(F.col("hash") <= F.col("bound")).select("lang", "hash", "excerpt").distinct()
    order = Window.partitionBy("lang").orderBy("hash", "excerpt")
    chosen = low.withColumn("place", F.row_number().over(order)).where(F.col("place") <= EXCERPTS_PER_LANGUAGE * HELD_BACK // (HELD_BACK - 1))
    rows = chosen.orderBy("lang", "place").collect()
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    training = [r for r in rows if r["place"] % HELD_BACK]
    unlike = noise([r["excerpt"] for r in training][:: len(languages)])
    data, counts = windows([r["excerpt"].encode() for r in training] + unlike)
    labels = np.repeat([languages.index(r["lang"]) for r in training] + [len(languages)] * len(unlike), counts)
    network = Network(len(languages) + 1)
    network.fit(data, labels)
    least = np.zeros((len(languages), len(LENGTHS)))
    for i, language in enumerate(languages):
        clean = [r["excerpt"].encode() for r in rows if r["lang"] == language and r["place"] % HELD_BACK == 0]
        if clean:
            least[i] = [LEAST_OF_CLEAN * np.quantile(pooled(network, [c[:n] for c in clean])[:, i], 0.02) for n in LENGTHS]
    return network, languages, least


def pooled(network: Network, texts: list[bytes]) -> np.ndarray:
    """Mean label probabilities over all bytes of each text (texts, labels)."""
    data, counts = windows(texts)
    sums = np.zeros((len(data) + 1, len(network.out)))
    for at in range(0, len(data), WINDOWS_PER_STEP):
        part = data[at : at + WINDOWS_PER_STEP].T.copy()
        found = network.probabilities(network.features(part))
        found *= (part > 0)[:, None, :]
        sums[at : at + part.shape[1]] = found.sum(axis=0).T
    starts = np.cumsum(counts) - counts
    total = np.add.reduceat(sums, starts, axis=0) if len(starts) else sums[:0]
    total[counts == 0] = 0
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with lang_pred, score and foreign, learned from ``labelled`` (text, lang).

    Only the text decides, all of it. lang_pred is the likeliest language, and
    foreign tells that the text scores far below clean ones of that language and
    length. Null texts, texts without a letter, and all texts if there is nothing
    to learn from are ``und`` with score 0, and foreign. Columns named like the new
    ones are replaced; repeated rows stay.
    """
    docs = docs.drop("lang_pred", "score", "foreign")
    trained = train(labelled)
    has_letter = F.coalesce(F.col("text").rlike(HAS_LETTER), F.lit(False))
    if trained is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "foreign": F.lit(True)})
    network, languages, least = trained

    @F.arrow_udf("struct<lang_pred:string,score:double,foreign:boolean>")
    def predicted(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in column:
            data, found, at = utf8(texts), [], 0
            while at < len(data):
                end, size = at, 0
                while end < len(data) and (end == at or size + len(data[end]) <= CHUNK_BYTES):
                    size += len(data[end])
                    end += 1
                found.append(pooled(network, data[at:end]))
                at = end
            shares = np.concatenate(found) if found else np.zeros((0, len(languages) + 1))
            shares = shares[:, :-1]
            best, scores = shares.argmax(axis=1), shares.max(axis=1)
            names = pa.array([languages[i] for i in best], pa.string())
            foreign = pa.array([s < np.interp(len(t), LENGTHS, least[i]) for i, s, t in zip(best, scores, data)], pa.bool_())
            yield pa.StructArray.from_arrays([names, pa.array(scores, pa.float64()), foreign], ["lang_pred", "score", "foreign"])

    result = docs.withColumn("_found", predicted("text"))
    return result.select(
        *docs.columns,
        F.when(has_letter, F.col("_found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(has_letter, F.col("_found.score")).otherwise(0.0).alias("score"),
        (~has_letter | F.col("_found.foreign")).alias("foreign"),
    )


def held_out() -> Column:
    """Every fifth document by a checksum of its id never trains the network; nor do documents without id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the table of documents, learned from those not held out."""
    docs = read_table(spark, data_dir, "documents")
    texts = docs.select("doc_id", "text", held_out().alias("held_out"))
    return identify(texts, docs.where(~held_out())).select("doc_id", "held_out", "lang_pred", "score")
